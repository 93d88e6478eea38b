"""Models trained on visit data for fair comparison, prediction and planning."""

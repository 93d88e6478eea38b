"""Multi-hop graph analyses: the reporting hierarchy, customer families and territories."""

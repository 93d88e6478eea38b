"""Store-level visit analytics: store identification, service levels and route coverage."""

"""Input tables, configuration and output storage."""

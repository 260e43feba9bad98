"""Reading, validating and writing the stored tables."""

"""Column expressions. None requires a shuffle, so all work on both batch and streaming DataFrames."""

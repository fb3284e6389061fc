"""Column expressions. None require a shuffle, so all support streaming DataFrames."""

"""Generic DataFrame transformations, parameterized by column name and independent of the paper schema."""

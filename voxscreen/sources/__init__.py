"""Reading and writing tables, CSV files and fitted models."""

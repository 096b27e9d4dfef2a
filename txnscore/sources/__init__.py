"""Reading and writing tables, CSV files, message topics and catalog tables."""

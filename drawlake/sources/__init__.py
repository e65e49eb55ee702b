"""Reading source and layer tables, and writing layer tables."""

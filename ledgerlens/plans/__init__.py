"""Jobs: each reads the source tables from a folder and runs one analysis or load."""

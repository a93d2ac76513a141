"""Table-level jobs. Each takes and returns DataFrames and stays lazy."""

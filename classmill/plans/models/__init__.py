"""Jobs that operate on the stored models table."""

"""NumPy routines that tasks run on one bounded batch of rows at a time."""

"""NumPy routines that run inside tasks, each on a bounded block of rows."""

"""NumPy routines that run inside Spark tasks on bounded Arrow batches."""

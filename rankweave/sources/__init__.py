"""Readers and writers: rating files, dense matrices, input tables and published results."""

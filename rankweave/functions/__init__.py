"""Column expressions for numeric parsing and formatting, factor vectors and learning rates."""

"""NumPy and Arrow kernels that process one bounded-size block of rows within a Spark task."""

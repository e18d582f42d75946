"""Column expressions for vectors, text, filters, quantization and JSON values."""

"""Column expressions over SAM text lines."""

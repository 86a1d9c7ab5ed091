"""Readers of the landing tables and of SAM text, and text writers for sorted parts."""

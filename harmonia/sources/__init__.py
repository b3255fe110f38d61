"""Declared schemas, table readers, CSV files and delivered extract lines."""

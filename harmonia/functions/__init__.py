"""Column expressions shared by the operators: code lookups, dates and text checks."""

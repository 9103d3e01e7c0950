"""Column expressions shared by the operators: time, JSON paths and text."""

"""Column expressions shared by the operators: code reading, factors, numerics."""

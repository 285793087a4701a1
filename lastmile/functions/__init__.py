"""Column expressions, exact global ranks and helpers for combining small results."""

"""Column expressions shared by the operators: casts, ordering keys, display formats, JSON checks."""

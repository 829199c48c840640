"""Column expressions shared by the operators (fiscal calendar, ids, lists)."""

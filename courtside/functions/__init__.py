"""Column expressions shared by the operators (labels, minutes, seasons, odds)."""

"""Column expressions shared by the operators (JSON, time, responses)."""

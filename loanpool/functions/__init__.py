"""Column expressions shared by the operators: dates, text tests, derived fields."""

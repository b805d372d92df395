"""Column expressions. All modules except ``needles`` use only Spark's built-in functions."""

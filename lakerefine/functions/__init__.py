"""Column expressions: text, time, month-name and JSON helpers used by the operators."""

"""Star schema warehouse: exactly-once loading and read access for reports."""

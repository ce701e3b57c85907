"""Column expressions: lenient typing, text and great-circle geometry."""

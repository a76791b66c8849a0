"""Column expressions: geometry, projection, WKT text, time slots, numbers."""

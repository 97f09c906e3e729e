"""Column expressions for text, numbers, labels, coordinates and geometry."""

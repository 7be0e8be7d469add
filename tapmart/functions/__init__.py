"""Column expressions for fares, local timestamps, coordinates, names and CSV parsing."""

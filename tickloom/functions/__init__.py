"""Column expressions for local timestamps, exact numerics, symbols and price bars."""

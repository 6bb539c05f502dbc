"""Column expressions for casting staged strings, date arithmetic, hashing and sums."""

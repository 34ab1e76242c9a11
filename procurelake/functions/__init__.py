"""Column expressions for cleaning and parsing raw values."""

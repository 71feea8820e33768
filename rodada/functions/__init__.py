"""Column expressions: text repair and folding, parsing, rounding, calendar features, geodesy."""

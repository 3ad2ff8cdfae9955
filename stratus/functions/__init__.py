"""Column expressions: calendar, bands, comfort score and exact rounding."""

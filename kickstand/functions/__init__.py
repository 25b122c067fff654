"""Column expressions: business definitions, exact arithmetic, dates and strict text parsing."""

"""Column expressions for rating formulas and text field parsing."""

"""Column expressions: revenue, flags, rules, calendar arithmetic, rounding, display text, tails."""

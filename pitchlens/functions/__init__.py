"""Column expressions: labels, location, game-state and flight features, names and tiers."""

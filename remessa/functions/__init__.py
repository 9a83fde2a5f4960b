"""Column expressions: extract field parsing, typing rules and name keys."""

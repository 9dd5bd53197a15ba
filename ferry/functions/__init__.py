"""Column expressions over paths, export targets, statuses and secrets."""

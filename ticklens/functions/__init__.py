"""Column-level building blocks: exact sums, time bucketing, JSON checks, text."""

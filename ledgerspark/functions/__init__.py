"""Column helpers shared by the operators: money rounding, ageing buckets,
skew-safe running totals, period spines and magnitude labels."""

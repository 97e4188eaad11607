"""Reusable DataFrame operators: first-arrival dedup, dense keys in arrival
order, seeded uniform ranking, histograms, box statistics, correlation."""

"""Spark jobs for the price-transparency files that health insurers publish."""

"""End-to-end jobs that read inputs, run operators and commit output."""

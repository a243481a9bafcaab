"""Readers for rate documents, CSV files, remote provider references and stored tables."""

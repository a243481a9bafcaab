"""Writers for CSV, JSON and Parquet output, and the commit protocol that publishes it."""

"""Reports and models built on the flattened rate and provider tables."""

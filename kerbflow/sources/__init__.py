"""Read feed files and lookups, and write tables."""

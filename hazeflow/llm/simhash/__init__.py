"""Near-duplicate detection by SimHash fingerprints."""

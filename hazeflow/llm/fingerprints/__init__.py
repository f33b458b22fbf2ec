"""Document fingerprints that can be subtracted to identify the paragraphs that differ."""

"""Data sources and sinks: the feed, record logs, archives and stored tables."""

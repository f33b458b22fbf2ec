"""URL-based page filtering: explicit allow/block rules first, then host reputation."""

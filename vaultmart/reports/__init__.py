"""Reports on the typed feeds: finance, usage, support and subscriber identity."""

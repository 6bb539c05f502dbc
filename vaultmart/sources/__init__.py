"""Data sources and sinks: staging feeds, text files, tables and databases."""

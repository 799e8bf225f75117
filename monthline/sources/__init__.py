"""Data sources and sinks: directories, tables, publishers and databases."""

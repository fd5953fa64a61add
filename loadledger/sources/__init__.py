"""Data sources and sinks: catalog tables and file directories."""

"""Data sources and sinks: source tables, lake zones and the relational read store."""

"""Data sources and sinks: typed files, text exports, demo data and the warehouse."""

"""Sinks that write results as machine-readable tables and human-readable documents."""

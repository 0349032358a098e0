"""Searches, summaries and drill-downs over the telemetry of all runs."""

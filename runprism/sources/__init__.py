"""Telemetry ingestion from event-log files and archives, saved API responses, and the live monitoring API."""

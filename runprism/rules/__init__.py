"""Diagnostic rules. Each returns one row per finding, and missing data never triggers a finding."""

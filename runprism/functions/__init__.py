"""Shared scalar helpers that build Spark SQL expressions from built-in functions.

Each helper takes and returns SQL expression strings, so helpers can be composed and
the full expression is sent to the JVM in a single call.
"""

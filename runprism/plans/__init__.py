"""Analysis of recorded query plans.

Each plan is stored in a single row of the executions table, so these jobs operate on its arrays and text
within that row. They need no extra shuffles or iterative joins, regardless of plan depth.
"""

"""Monitor running applications with Structured Streaming.

Input can be duplicated or arrive days late and must never be dropped, so these jobs use no watermark. Task and job
state is kept in Spark's state store. Each micro-batch is then merged into persistent tables idempotently, so
replays are safe.
"""

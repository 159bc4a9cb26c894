"""Incremental jobs. Each processes all available input, stops, and resumes from its checkpoint on the next run.

Spark may replay the micro-batch that was running when a job stopped. All sinks here are idempotent, so replays are
safe, and results do not depend on batch boundaries or order.
"""

"""Structured Streaming jobs. Each keeps a checkpoint and publishes every micro-batch exactly once.

By default, a job processes all available data and returns its table. If ``every`` is set to a trigger interval such
as "5 minutes", it keeps running instead. No job uses a watermark, so rows are never dropped for arriving late.
"""

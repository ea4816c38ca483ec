"""Structured Streaming jobs.

By default, a job processes all available data and returns its table. With an interval in its
:class:`~travel_mart.streaming.runner.TriggerConfig`, it keeps polling its source. Progress is
checkpointed in the warehouse, so the same call resumes after a stop without losing or duplicating
rows.
"""

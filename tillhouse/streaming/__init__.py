"""Structured Streaming jobs that keep the warehouse and its aggregates up to date.

Each job takes a session, an input directory, an ``output_dir`` and a ``RateLimit``, and returns its
result as of when the stream stops. When restarted with the same ``output_dir``, a job resumes from
its checkpoint without losing or duplicating rows.

No job uses a watermark: order lines are processed however late they arrive, and duplicates are
detected however long after the original delivery.
"""

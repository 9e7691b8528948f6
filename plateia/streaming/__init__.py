"""Structured Streaming jobs: running totals, payload-cache upserts and continuous ingestion.

Every job is restartable: Spark's checkpoint records the files already read
and the aggregation state, and each micro-batch writes its results under its
own batch id, so a replayed batch overwrites its own output instead of adding
to it.
"""

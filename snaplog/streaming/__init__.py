"""Structured Streaming versions of the incremental jobs.

Each stream is read in arrival order and handled by a ``foreachBatch`` sink
that merges the micro-batch into state tables partitioned by a hash bucket of
the key and by day.  Only the partitions a batch touches are re-aggregated
and overwritten, which makes every batch idempotent: a replay after a
restart rewrites the same partitions with the same rows.  State is kept
without expiry, so rows arriving days late re-open the days they belong to;
results such as the change log are derived from the state when read.
"""

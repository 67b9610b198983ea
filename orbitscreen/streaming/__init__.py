"""Structured Streaming jobs that update warehouse tables incrementally as data arrives.

Rows may arrive days late and must still be counted, so they can't be dropped by a watermark. To avoid
unbounded growth of the state store, most jobs append the data they need to a partitioned history table and
recompute only the partitions affected by each micro-batch. Batch processing is idempotent, which
together with checkpointing gives exactly-once results.
"""

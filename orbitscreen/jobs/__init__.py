"""Batch jobs that keep the warehouse up to date. All jobs are idempotent: reruns create no duplicates."""

"""Batch jobs that write their results to storage. All jobs are idempotent and safe to rerun."""

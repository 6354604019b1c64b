"""Batch jobs that maintain stored tables. Jobs are safe to interrupt and rerun unless documented otherwise."""

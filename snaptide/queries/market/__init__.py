"""Queries over quote pages and ticks."""

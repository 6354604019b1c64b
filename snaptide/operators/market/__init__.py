"""Operators for index quotes: polled pages, ticks, data quality checks and derived price series."""

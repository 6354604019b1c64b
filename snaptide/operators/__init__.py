"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed by channel, title, symbol or category. Operators therefore reduce rows before
shuffling, and apply window functions only to partitions whose size is bounded by a time or date range.
"""

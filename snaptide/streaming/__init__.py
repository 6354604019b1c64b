"""Structured Streaming jobs that read from landing directories.

Jobs keep their state in their output tables rather than in a watermarked state store. As a result,
late rows are never dropped and executor state does not grow over the lifetime of a stream.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""

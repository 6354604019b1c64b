"""Queries over option chains."""

"""Queries over the video catalog."""

"""Readers that parse landed files and API responses into typed rows."""

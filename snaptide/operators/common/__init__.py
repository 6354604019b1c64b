"""Generic distributed operators with no video- or market-specific logic."""

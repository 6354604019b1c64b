"""Option chain operators for expiry coverage, open interest analysis, valuation and settlement."""

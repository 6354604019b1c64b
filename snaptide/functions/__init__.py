"""Column expressions. Malformed input returns null, whether or not ANSI mode is enabled."""

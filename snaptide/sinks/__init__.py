"""Table sinks with writes that can be safely retried after an interruption."""

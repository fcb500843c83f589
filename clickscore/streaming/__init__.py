"""Per-user aggregates maintained over the click log read as a stream."""

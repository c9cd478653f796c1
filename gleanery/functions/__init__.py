"""Column expressions for datestamps, sets, request strings and XML."""

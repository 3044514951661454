"""streaming of cardledger."""

"""sources of cardledger."""

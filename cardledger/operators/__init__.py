"""operators of cardledger."""

"""functions of cardledger."""

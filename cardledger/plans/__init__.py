"""plans of cardledger."""

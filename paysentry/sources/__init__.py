"""Reading topics (batch and streaming) and the keyed ledger."""

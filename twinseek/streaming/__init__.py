"""Structured Streaming jobs: decoding the request topic, answering requests
micro-batch by micro-batch, and applying the change feed to the index."""

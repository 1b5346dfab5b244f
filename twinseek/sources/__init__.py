"""Readers and decoders of the raw inputs: the question export (Parquet or
CSV), its change feed, request messages, fetched pages and user links."""

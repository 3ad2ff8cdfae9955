"""Schemas, table readers and writers, payload decoding and the HTTP fetch."""

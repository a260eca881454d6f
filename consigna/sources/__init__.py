"""Schemas, table readers, feed loaders and idempotent sinks."""

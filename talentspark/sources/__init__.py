"""Readers and writers: table schemas, CSV interchange, keyed JSON, model bundles, logs."""

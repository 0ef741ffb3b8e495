"""Readers and writers: the input tables, small hand-off files, example shards."""

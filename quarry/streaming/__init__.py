"""Incremental jobs over arriving rows, resumable from a checkpoint."""

"""Readers and writers: export files, CSV and TSV text, index tables."""

"""Readers and writers: the given tables, raw CSV, file-system helpers."""

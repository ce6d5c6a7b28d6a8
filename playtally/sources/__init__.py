"""Readers and writers for line-delimited files, raw records, snapshots, published models and scratch storage."""

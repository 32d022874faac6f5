"""Readers and writers: input tables, JSON documents, snapshots, published tables."""

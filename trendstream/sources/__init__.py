"""Readers and writers for externally managed data: input tables, topics and file datasets."""

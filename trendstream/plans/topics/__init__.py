"""Queries for reading, validating and publishing topic records, and computing topic metrics."""

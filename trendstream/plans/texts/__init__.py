"""Queries for cleaning, parsing and rendering post text."""

"""Text archives, post logs and timelines."""

"""Converting, writing and sampling datasets."""

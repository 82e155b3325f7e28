"""Streaming jobs that run over stored tables until all available data is processed."""

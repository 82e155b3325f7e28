"""Ranked reports and related trend analyses over the stored posts."""

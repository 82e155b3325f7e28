"""Follow, reply and redirect graphs."""

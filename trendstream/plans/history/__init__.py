"""Term tables, report history and report logs."""

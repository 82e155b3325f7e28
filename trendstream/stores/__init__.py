"""Tables persisted across job runs. Interrupted writes are safe to retry."""

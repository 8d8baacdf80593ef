"""Audits of hub data that a sync never cleans up: orphaned records, duplicates and edit history."""

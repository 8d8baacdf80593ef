"""Learning, event and facility reporting metrics for programme managers."""

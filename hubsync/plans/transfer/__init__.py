"""Load facility values from national server responses into the hub, all countries in one batch."""

"""Structured Streaming jobs over the growing tables (rights, title orders, milestones)."""

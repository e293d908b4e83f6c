"""Operational reports on call volumes, unit activity, and relationships between events."""

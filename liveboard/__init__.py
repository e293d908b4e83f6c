"""Maintain a live board of recent emergency calls and analyse the underlying dispatch history."""

from liveboard.settings import DEFAULTS, Database, DenyRule, Settings

__all__ = ["DEFAULTS", "Database", "DenyRule", "Settings"]

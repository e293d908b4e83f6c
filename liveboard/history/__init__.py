"""Curated tables over the full history: calls, call versions, addresses and unit movements."""

"""Structured Streaming jobs. Each reads a landing folder and resumes from its own checkpoint."""

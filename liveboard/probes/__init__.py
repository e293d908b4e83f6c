"""Diagnostic jobs that run individual parts of the cycle in isolation for troubleshooting."""

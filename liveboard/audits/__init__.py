"""Refresh cycle audits: data loss, incorrect board rows and lookback window sizing."""

"""The refresh cycle: collect recent calls, merge them into the board, evict, and publish."""

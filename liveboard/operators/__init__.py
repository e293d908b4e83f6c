"""Domain-independent DataFrame operators that take columns and keys as arguments."""

"""Table maintenance: extraction, validation, purging and repair."""

"""Comment history processing: filtering publishable lines, digests and deny list maintenance."""

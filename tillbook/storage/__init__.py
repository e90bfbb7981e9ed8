"""Job storage: scratch space in the shared folder and atomically updated tables."""

"""Entity resolution for client names."""

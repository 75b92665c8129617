"""Reports on cleaned income records."""

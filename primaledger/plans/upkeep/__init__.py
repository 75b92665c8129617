"""Maintenance jobs that keep the stored ledger and its summary up to date."""

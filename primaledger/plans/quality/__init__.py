"""Audits of data quality and the effects of cleaning."""

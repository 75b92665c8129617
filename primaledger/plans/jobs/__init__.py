"""ETL jobs that transform CSV exports into cleaned tables, reports and messages."""

"""Reading and publishing ledgers, SQL dumps and CSV exports."""

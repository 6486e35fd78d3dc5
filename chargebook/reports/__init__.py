"""Read-only reports. Each module has a `_sql` counterpart with equivalent DuckDB queries."""

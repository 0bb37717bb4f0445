"""Load targets: Parquet and database tables with atomic writes."""

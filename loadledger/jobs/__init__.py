"""ETL job entry points, invoked by a scheduler or the CLI."""

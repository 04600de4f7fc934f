"""Load delivered files into batch-versioned history tables and collect load metrics with PySpark."""

"""Column functions: strict parsers for numbers, dates, CSV and JSON, and the row digest. All run in the JVM."""

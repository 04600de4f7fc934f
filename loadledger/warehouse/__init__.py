"""Tables with atomic commits: history tables, their batch logs, and the job run registry."""

"""DataFrame-to-DataFrame operators: staging, star schema, marts and reports."""

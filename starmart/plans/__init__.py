"""Jobs: the warehouse refresh and its steps, and per-report entry points."""

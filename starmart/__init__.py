"""starmart: a retail sales warehouse built as Spark DataFrame jobs.

Raw pet-supplies sale records (50 text fields each) are typed leniently,
reshaped into a star schema keyed by deterministic SHA-256 surrogate keys,
and summarised into six analytical marts plus top-k and breakdown reports.
"""

__all__ = ["schema"]

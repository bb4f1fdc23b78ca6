"""Market-health and risk monitoring for perpetual-futures venues, built on Spark.

Landed venue messages are normalised into trade and quote tables, quotes are reduced
to per-minute health features, declarative risk rules are evaluated with cool-off,
and operational reports summarise the results. Batch and streaming jobs share the
same DataFrame transformations.
"""

__all__ = ["session", "schemas"]

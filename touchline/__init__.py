"""touchline: a PySpark library that turns raw football snapshot tables into
analytics-ready layers.

Raw snapshots are landed as Bronze tables with lineage columns, checked with
rule-driven data-quality checks, cleaned and conformed into a star schema
(Silver), kept as type 2 history where entities change, and aggregated into
marts (Gold). Every operator is a ``DataFrame -> DataFrame`` transformation
built from Spark's own expressions, so Catalyst plans and Tungsten runs it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

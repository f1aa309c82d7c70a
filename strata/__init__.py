"""strata: subscription, airplay, banking and lead reporting on Spark.

Every report is a function from DataFrames to a DataFrame, built from
Spark SQL column expressions, joins, aggregates and windows so Catalyst
can prune, push down and plan it.  Jobs that read a folder of Parquet
tables and write tables live in :mod:`strata.plans` and
:mod:`strata.streaming`.
"""

__all__ = ["session", "tables"]

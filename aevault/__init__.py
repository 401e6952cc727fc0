"""Adverse-event warehouse on Spark.

Loads raw vaccine (VAERS-style) and drug (FAERS-style) adverse-event report tables,
types, repairs and cleanses them, normalizes them into warehouse entities with
deterministic surrogate keys, checks key and referential integrity, and reports on the
two sources separately and side by side.

Every operator is a function from DataFrames to a DataFrame built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and picks
the join strategy at run time.
"""

__version__ = "0.1.0"

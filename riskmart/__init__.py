"""riskmart: a Spark batch and streaming engine for school-assessment score data.

It turns landed CSV score files into a risk-scored star-schema warehouse:
bronze lines are parsed and validated per landing, clean rows are scored by a
Spark ML random forest, written to date-partitioned silver Parquet, loaded into
two dimensions and a fact with row-level lineage, audited and published
atomically, and reported on (education view, at-risk log, model monitoring).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

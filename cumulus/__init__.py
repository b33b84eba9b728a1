"""cumulus: warehouse models on Spark.

Cumulative dimension snapshots with type-2 history, deduplicated fact
tables, a property graph of a sports league, activity date lists with
32-bit masks, and monthly metric arrays, each as a daily or yearly step and
as a one-job backfill over DataFrames.
"""

__version__ = "0.1.0"

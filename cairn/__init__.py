"""cairn: profile tables and fit baseline models on them with Spark.

Operators take and return DataFrames. Profiling and preparation are Spark SQL
aggregates and projections; the models are fitted with Spark MLlib on a whole
table, or with grouped Spark aggregations when one model is wanted per group
(per survey block, per uploaded file).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

"""framewise: profiling, cleaning and chart statistics for large tables on Spark.

Every operator is a plain function ``f(df, ...) -> DataFrame`` built from Spark's
built-in expressions, so it composes with ``df.transform`` and runs on the cluster.
Only small statistics tables are ever broadcast; nothing is collected to the driver.
"""

__version__ = "0.1.0"

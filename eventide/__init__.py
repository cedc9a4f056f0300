"""eventide: customer event analytics on Spark.

Turns raw customer event logs into per-customer conversion and churn labels with
count, recency and tenure features; profiles and bins feature tables; draws
reproducible class-balanced samples; trains decision trees; and reports the
resulting customer segments with readable rules, class counts, AUC and lift.

Every operator is a DataFrame -> DataFrame transformation (or a ``pyspark.ml``
fit), so Catalyst plans it and the work runs in the executors.
"""

__version__ = "0.1.0"

"""cardpulse: per-customer behavioural features, target encodings, text affinity
scores and a boosted-tree ensemble over card-transaction logs, built on Spark.

Every operator is a DataFrame -> DataFrame function. Only bounded state (code
lists, feature names, models and metrics) ever reaches the Spark driver.
"""

__version__ = "0.1.0"

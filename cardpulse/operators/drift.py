"""Feature drift: does each feature's distribution on the validation and test
customers look like the one the model was fitted on?

The matrix is unpivoted to (customer, split, feature, value) rows and summarised
per (feature, split): count, mean, sample spread, share of exact zeros and exact
quartiles. Each split is then set against the training split of the same
feature by the standardised mean difference (mean - train mean) / (train std +
eps). The summaries are grouped by (feature, split), so the work spreads over
features. The quartiles use the bucketed exact quantile operator, which here
shuffles only values near a quartile, not those of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import EPS
from cardpulse.operators.quantiles import exact_quantiles

KEYS = ["position", "split"]


def long_features(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """(split, position, value) for every customer and listed feature, which is named by its position in the list."""
    return matrix.select("split", F.posexplode(F.array(*[F.col(n).cast("double") for n in names])).alias("position", "value"))


def feature_drift(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature and split: n, mean, std, zero_share, q25, median, q75 and
    mean_shift, the standardised mean difference against the training split
    (0 for the training split itself, null when a feature has no training values)."""
    long = long_features(matrix, names)
    v = F.col("value")
    stats = long.groupBy(*KEYS).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.avg((v == 0).cast("double")).alias("zero_share"))
    q = exact_quantiles(long, KEYS, "value", [0.25, 0.5, 0.75], few_keys=True)
    of_train = Window.partitionBy("position")
    train_mean, train_std = (F.max(F.when(F.col("split") == "train", F.col(c))).over(of_train) for c in ("mean", "std"))
    shift = (F.col("mean") - train_mean) / (F.coalesce(train_std, F.lit(0.0)) + F.lit(EPS))
    out = stats.withColumn("mean_shift", shift).join(q, KEYS, "left")
    feature = F.array(*[F.lit(n) for n in names])[F.col("position")]
    return out.select(feature.alias("feature"), "split", F.col("n").cast("bigint"), "mean", "std", "zero_share",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
                      "mean_shift")

"""Approximate per-customer statistics for inputs where exact ones are too costly.

Both use mergeable sketches, so map tasks combine rows before the shuffle and
a customer with a large share of the rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY = "customer_id"


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and median of non-null amounts from quantile summaries.

    Each value is an observed amount whose rank is within n / accuracy of the
    exact one; customers without amounts get 0.
    """
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    g = tx.groupBy(ENTITY).agg(q.alias("_q"))
    return g.select(ENTITY, *[F.coalesce(F.col("_q")[i], F.lit(0.0)).alias(n)
                              for i, n in enumerate(["approx_q25", "approx_median", "approx_q75"])])


def approx_code_diversity(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct categories, types and terminals from HyperLogLog sketches.

    With lg_k = 14 the relative standard error is about 0.8%; small counts are
    held as exact coupon lists.
    """
    def est(value: str | Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, int(lg_k)))

    # The sketch skips empty text, which is a value like any other here.
    terminal = F.concat(F.lit("="), "term_id")

    g = tx.groupBy(ENTITY).agg(est("mcc_code").alias("mcc_approx"), est("tr_type").alias("tr_type_approx"),
                               est(terminal).alias("term_approx"))
    return g.select(ENTITY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("mcc_approx", "tr_type_approx", "term_approx")])

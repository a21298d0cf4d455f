"""Exact quantiles per group without holding a whole group in one task.

Spark's ``percentile`` aggregate keeps a map of every distinct value of a
group and merges it in one task, so a key holding a large share of the rows
(a shared account) needs memory in proportion to its distinct values. This
operator computes the same numbers as a composition of ordinary steps:

1. Count rows per (key, value). The aggregate combines map-side and is
   shuffled on both columns, so a hot key spreads over all reducers.
2. Put each distinct value in a bucket of a fixed logarithmic grid (a fixed
   number of steps per power of two, mirrored for negative values). The grid
   is order-preserving and independent of the data, so the per-key histogram
   has a bounded number of rows whatever the key's size.
3. A running count over the histogram gives each bucket's rank range; the
   buckets holding the target ranks are kept (at most two per quantile).
4. Only the distinct values of those buckets are ordered, each bucket on its
   own, to find the values at the target ranks.
5. The result is interpolated exactly as ``percentile`` does: position
   ``p * (n - 1)``, linear between the values at its floor and ceiling ranks.

Rows whose value is null or NaN are ignored; a key without values gets no row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per power of two: neighbouring bucket edges differ by about 1.1 %.
STEPS_PER_OCTAVE = 64
# Exponent range of finite doubles, subnormals included.
_MIN_EXP, _MAX_EXP = -1075, 1025


def log_bucket(v: Column, steps: int = STEPS_PER_OCTAVE) -> Column:
    """An order-preserving integer bucket of a double: equal values share a
    bucket and a smaller value never gets a larger bucket."""
    lo, hi = _MIN_EXP * steps, _MAX_EXP * steps
    mag = F.least(F.greatest(F.floor(F.log2(F.abs(v)) * F.lit(float(steps))), F.lit(lo)), F.lit(hi))
    mag = mag - F.lit(lo) + F.lit(1)
    return F.when(v == 0, F.lit(0).cast("bigint")).when(v > 0, mag).otherwise(-mag)


def _position(n: Column, p: float) -> Column:
    return (n - F.lit(1)).cast("double") * F.lit(float(p))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    out: str = "q", steps: int = STEPS_PER_OCTAVE, few_keys: bool = False) -> DataFrame:
    """(keys..., out) with ``out`` an array of the exact quantiles at ``probs``.

    Matches ``percentile(value, array(probs))`` per group of ``keys``. With ``few_keys``, a few thousand at most,
    ``df`` is read twice and only the values of the buckets that hold the target ranks are shuffled.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    if not probs or any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    rows = (df.select(*keys, F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    count, bucket = F.count(F.lit(1)).alias("_c"), log_bucket(F.col("_v"), steps)
    if few_keys:
        hist = rows.groupBy(*keys, bucket.alias("_b")).agg(count)
    else:
        counts = rows.groupBy(*keys, "_v").agg(count).withColumn("_b", bucket)
        hist = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c"))
    per_key = Window.partitionBy(*keys)
    running = per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(*keys, "_b", (F.sum("_c").over(running) - F.col("_c")).alias("_lo"),
                       F.sum("_c").over(running).alias("_hi"), F.sum("_c").over(per_key).alias("_n"))
    n = F.col("_n")
    ranks = F.array_distinct(F.array(*[r for p in probs for r in (F.floor(_position(n, p)).cast("bigint"),
                                                                  F.ceil(_position(n, p)).cast("bigint"))]))
    chosen = hist.withColumn("_ranks", ranks) \
        .where(F.exists("_ranks", lambda r: (r >= F.col("_lo")) & (r < F.col("_hi")))).select(*keys, "_b", "_lo", "_n")
    if few_keys:
        fine = (rows.withColumn("_b", bucket).join(F.broadcast(chosen), [*keys, "_b"])
                .groupBy(*keys, "_b", "_lo", "_n", "_v").agg(count))
    else:
        fine = counts.join(chosen, [*keys, "_b"])

    inside = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    fine = fine.select(*keys, "_v", "_n", ranks.alias("_ranks"),
                       (F.col("_lo") + F.sum("_c").over(inside) - F.col("_c")).alias("_s"),
                       (F.col("_lo") + F.sum("_c").over(inside)).alias("_e"))
    hits = fine.select(*keys, "_v", "_n", F.explode(F.filter(
        "_ranks", lambda r: (r >= F.col("_s")) & (r < F.col("_e")))).alias("_r"))
    # At most two ranks per quantile reach this aggregate per key.
    at = hits.groupBy(*keys).agg(F.max("_n").alias("_n"),
                                 F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_m"))

    def quantile(p: float) -> Column:
        pos = _position(F.col("_n"), p)
        lo, hi = F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")
        v_lo, v_hi = F.element_at("_m", lo), F.element_at("_m", hi)
        mixed = (hi.cast("double") - pos) * v_lo + (pos - lo.cast("double")) * v_hi
        return F.when((lo == hi) | (v_lo == v_hi), v_lo).otherwise(mixed)

    return at.select(*keys, F.array(*[quantile(p) for p in probs]).alias(out))


def quantiles_of(df: DataFrame, keys: Sequence[str], specs: dict[str, tuple[Column, Sequence[float]]],
                 steps: int = STEPS_PER_OCTAVE) -> DataFrame:
    """Several quantile arrays per key in one computation.

    ``specs`` maps an output name to (value expression, probabilities). The
    values of all specs are stacked under a spec number, so the rows are
    counted and ordered once; the results are then spread back into one
    column per spec.
    """
    keys = list(keys)
    names = list(specs)
    probs = sorted({float(p) for _, ps in specs.values() for p in ps})
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_spec"), expr.cast("double").alias("_v"))
        for i, (expr, _) in enumerate(specs.values())])).alias("_x")).select(*keys, "_x.*")
    q = exact_quantiles(stacked, [*keys, "_spec"], "_v", probs, "_q", steps)
    cols = []
    for i, name in enumerate(names):
        idx = [probs.index(float(p)) for p in specs[name][1]]
        pick = F.array(*[F.col("_q")[j] for j in idx])
        cols.append(F.max(F.when(F.col("_spec") == i, pick)).alias(name))
    return q.groupBy(*keys).agg(*cols)


def quantiles_by_size(df: DataFrame, keys: Sequence[str], specs: dict[str, tuple[Column, Sequence[float]]], entity: str,
                      large: Sequence[int] | None) -> DataFrame:
    """:func:`quantiles_of`, in one aggregate for all but the ``large`` values of the column ``entity`` (one of ``keys``).

    Values of the others fit in a task's memory, so ``percentile`` needs one shuffle for them. Without a list all
    count as large."""
    if large is None:
        return quantiles_of(df, keys, specs)

    def plain(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.percentile(e.cast("double"), F.array(*[F.lit(float(p)) for p in ps])).alias(name)
                                         for name, (e, ps) in specs.items()])

    return by_size(df, entity, large, plain, lambda rows: quantiles_of(rows, keys, specs))


def by_size(df: DataFrame, entity: str, large: Sequence[int], plain: Callable[[DataFrame], DataFrame],
            bounded: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``bounded`` of the rows of the ``large`` entities, and ``plain`` of all others."""
    if not large:
        return plain(df)
    chosen = F.col(entity).isin(*large)
    return plain(df.where(~chosen)).unionByName(bounded(df.where(chosen)))

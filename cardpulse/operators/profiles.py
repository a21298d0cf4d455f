"""Per-customer profiles computed in one pass over the transactions.

Each family is a pair of mappings: aggregate expressions (intermediate names
start with ``_``) and finishing expressions over those intermediates. A
standalone profile runs one ``groupBy(customer_id).agg`` for its family; the
feature matrix merges all families into a single aggregate, so the table is
scanned and shuffled once. Every aggregate here has a partial (map-side) form,
so a customer holding a large share of the rows never lands whole in one task
before the final merge of already-combined buffers. Exact quantiles are the
exception: they are declared separately and computed by the bucketed
``exact_quantiles`` operator, then joined on the key.

Conventions: ``a`` is the amount with NaN read as null, ``t`` the parsed time.
Anything undefined (no qualifying rows, deviation of one value, empty
denominator) ends as 0; ratios use the unfilled values where a rule says so.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import AMOUNT_BAND_LABELS, EPS
from cardpulse.functions import amount_band, day_part, hour_of, is_weekend, month_of, weekday_of
from cardpulse.functions.scalar import epoch_micros
from cardpulse.operators.quantiles import quantiles_by_size

ENTITY = "customer_id"


def prepare(tx: DataFrame) -> DataFrame:
    """Add calendar parts and the amount band to cleaned transactions, once."""
    t = F.col("tr_datetime")
    return tx.select(
        "*",
        hour_of(t).alias("hour"),
        weekday_of(t).alias("weekday"),
        month_of(t).alias("month"),
        is_weekend(t).alias("is_weekend"),
        day_part(hour_of(t)).alias("day_part"),
        amount_band("amount").alias("band"),
    )


def _fill(c: Column, value=0.0) -> Column:
    return F.coalesce(c, F.lit(value))


def _timed_aggs() -> dict[str, Column]:
    """Rows with a valid time: the one denominator of all shares of them, each of which needs only a count."""
    return {"_timed": F.count("hour")}


def _timed_share(count: str) -> Column:
    return _fill(F.try_divide(F.col(count), F.col("_timed")))


class Family:
    """Aggregates plus finishing expressions of one feature family.

    ``quantiles`` maps an intermediate name to (value expression, probabilities);
    each becomes an array column of exact quantiles next to the aggregates.
    """

    def __init__(self, name: str, aggs: dict[str, Column], outputs: dict[str, Column],
                 quantiles: dict[str, tuple[Column, list[float]]] | None = None):
        self.name = name
        self.aggs = aggs
        self.outputs = outputs
        self.quantiles = quantiles or {}

    @property
    def columns(self) -> list[str]:
        return list(self.outputs)


def merged_aggs(families: Iterable[Family]) -> dict[str, Column]:
    merged: dict[str, Column] = {}
    for fam in families:
        for k, v in fam.aggs.items():
            merged.setdefault(k, v)
    return merged


def merge_aggs(families: Iterable[Family]) -> list[Column]:
    return [v.alias(k) for k, v in merged_aggs(families).items()]


def merged_quantiles(families: Iterable[Family]) -> dict[str, tuple[Column, list[float]]]:
    merged: dict[str, tuple[Column, list[float]]] = {}
    for fam in families:
        for k, v in fam.quantiles.items():
            merged.setdefault(k, v)
    return merged


def with_quantiles(agg: DataFrame, rows: DataFrame, families: Iterable[Family],
                   keys: list[str], large: list[int] | None = None) -> DataFrame:
    """Join the families' exact quantiles (one computation for all) onto ``agg``.

    ``large`` lists the customers with very many rows, if they are known."""
    specs = merged_quantiles(families)
    if not specs:
        return agg
    return agg.join(quantiles_by_size(rows, keys, specs, ENTITY, large), keys, "left")


def is_buffer_aggregate(c: Column) -> bool:
    """Aggregates that keep an object buffer (exact quantiles, sets) and so run
    outside code generation."""
    text = str(c).lower()
    return any(f in text for f in ("percentile", "collect_set", "collect_list", "min_by", "max_by"))


def run_families(df: DataFrame, families: list[Family], key: str | list[str] = ENTITY) -> DataFrame:
    """One aggregate for all families, then one projection of their outputs."""
    keys = [key] if isinstance(key, str) else list(key)
    agg = with_quantiles(df.groupBy(*keys).agg(*merge_aggs(families)), df, families, keys)
    outs = []
    for fam in families:
        outs.extend(v.alias(k) for k, v in fam.outputs.items())
    return agg.select(*keys, *outs)


# ---------------------------------------------------------------- amount stats
def _base_aggs() -> dict[str, Column]:
    a = F.col("amount")
    return {"_n": F.count(a), "_sum": F.sum(a)}


def amount_stats_family() -> Family:
    a = F.col("amount")
    aggs = {**_base_aggs(),
            "_mean": F.avg(a), "_std": F.stddev_samp(a), "_min": F.min(a), "_max": F.max(a)}
    mean, std = _fill(F.col("_mean")), _fill(F.col("_std"))
    lo, hi = _fill(F.col("_min")), _fill(F.col("_max"))
    out = {
        "tx_count": F.col("_n"),
        "amount_sum": _fill(F.col("_sum")),
        "amount_mean": mean,
        "amount_std": std,
        "amount_min": lo,
        "amount_max": hi,
        "amount_q25": _fill(F.col("_q")[0]),
        "amount_median": _fill(F.col("_q")[1]),
        "amount_q75": _fill(F.col("_q")[2]),
        "amount_cv": std / (F.abs(mean) + F.lit(EPS)),
        "amount_range": hi - lo,
    }
    return Family("amount_stats", aggs, out, {"_q": (a, [0.25, 0.5, 0.75])})


# ---------------------------------------------------------------- signed stats
def signed_stats_family() -> Family:
    a = F.col("amount")
    pos, neg = F.when(a > 0, a), F.when(a < 0, a)
    aggs = {**_base_aggs()}
    out = {}
    for side, v in (("pos", pos), ("neg", neg)):
        aggs.update({f"_{side}_n": F.count(v), f"_{side}_s": F.sum(v),
                     f"_{side}_m": F.avg(v), f"_{side}_sd": F.stddev_samp(v)})
        out.update({f"{side}_count": F.col(f"_{side}_n"), f"{side}_sum": _fill(F.col(f"_{side}_s")),
                    f"{side}_mean": _fill(F.col(f"_{side}_m")),
                    f"{side}_std": _fill(F.col(f"_{side}_sd"))})
    out["pos_ratio"] = F.col("_pos_n") / (F.col("_n") + F.lit(EPS))
    both = (F.col("_pos_n") > 0) & (F.col("_neg_n") > 0)
    out["pos_neg_amount_ratio"] = F.when(
        both, F.col("_pos_s") / (F.abs(F.col("_neg_s")) + F.lit(EPS))).otherwise(F.lit(0.0))
    return Family("signed_stats", aggs, out)


# -------------------------------------------------------------- code diversity
def code_diversity_family() -> Family:
    # Code sets are bounded by the code domain, so collect_set stays small and,
    # unlike several count-distincts, does not expand the input.
    aggs = {"_mcc_set": F.size(F.collect_set("mcc_code")),
            "_tr_set": F.size(F.collect_set("tr_type")),
            "_term_miss": F.avg(F.col("term_id_missing").cast("double"))}
    out = {"mcc_nunique": F.col("_mcc_set").cast("bigint"),
           "tr_type_nunique": F.col("_tr_set").cast("bigint"),
           "term_missing_ratio": _fill(F.col("_term_miss"))}
    return Family("code_diversity", aggs, out)


# ---------------------------------------------------------------- time profile
def time_profile_family() -> Family:
    h = F.col("hour")
    # Months of year as a 12-bit mask: an exact distinct count that stays a
    # plain (code-generated) aggregate.
    aggs = {**_timed_aggs(), "_h_mean": F.avg(h), "_h_std": F.stddev_samp(h),
            "_wknd": F.count_if(F.col("is_weekend") == 1),
            "_months": F.expr("bit_count(bit_or(shiftleft(1, month)))")}
    for part in ("morning", "afternoon", "evening", "night"):
        aggs[f"_{part}"] = F.count_if(F.col("day_part") == part)
    out = {"hour_mean": _fill(F.col("_h_mean")), "hour_std": _fill(F.col("_h_std")),
           "weekend_ratio": _timed_share("_wknd")}
    for part in ("morning", "afternoon", "evening", "night"):
        out[f"{part}_ratio"] = _timed_share(f"_{part}")
    out["month_nunique"] = _fill(F.col("_months"), 0).cast("bigint")
    return Family("time_profile", aggs, out)


def weekday_shares_family() -> Family:
    aggs = _timed_aggs() | {f"_dow{d}": F.count_if(F.col("weekday") == d) for d in range(7)}
    out = {f"dow{d}_ratio": _timed_share(f"_dow{d}") for d in range(7)}
    return Family("weekday_shares", aggs, out)


def activity_span_family() -> Family:
    t = F.col("tr_datetime")
    aggs = {**_base_aggs(), "_tmin": F.min(t), "_tmax": F.max(t)}
    span = epoch_micros("_tmax") - epoch_micros("_tmin")
    days = _fill(F.floor(span / F.lit(86_400_000_000)), 0).cast("bigint")
    out = {"active_days": days,
           "tx_per_day": F.col("_n") / (days + F.lit(1)),
           "amount_per_day": _fill(F.col("_sum")) / (days + F.lit(1))}
    return Family("activity_span", aggs, out)


def weekend_contrast_family() -> Family:
    a, w = F.col("amount"), F.col("is_weekend")
    aggs = {"_wknd_mean": F.avg(F.when(w == 1, a)), "_wkdy_mean": F.avg(F.when(w == 0, a))}
    wk, wd = _fill(F.col("_wknd_mean")), _fill(F.col("_wkdy_mean"))
    out = {"weekend_amount_mean": wk, "weekday_amount_mean": wd, "wknd_wkdy_diff": wk - wd}
    return Family("weekend_contrast", aggs, out)


def bucket_shares_family() -> Family:
    aggs = {**_base_aggs()}
    out = {}
    for label in AMOUNT_BAND_LABELS:
        aggs[f"_band_{label}"] = F.count_if(F.col("band") == label)
        out[f"bucket_{label}"] = _fill(F.try_divide(F.col(f"_band_{label}"), F.col("_n")))
    return Family("bucket_shares", aggs, out)


def hour_shares_family() -> Family:
    aggs = _timed_aggs() | {f"_hour{h}": F.count_if(F.col("hour") == h) for h in range(24)}
    out = {f"hour_share_{h}": _timed_share(f"_hour{h}") for h in range(24)}
    return Family("hour_shares", aggs, out)


def signed_extremes_family() -> Family:
    a = F.col("amount")
    aggs, out, quantiles = {}, {}, {}
    for side, v in (("pos", F.when(a > 0, a)), ("neg", F.when(a < 0, a))):
        aggs.update({f"_{side}_lo": F.min(v), f"_{side}_hi": F.max(v)})
        quantiles[f"_{side}_med"] = (v, [0.5])
        out.update({f"{side}_min": _fill(F.col(f"_{side}_lo")),
                    f"{side}_max": _fill(F.col(f"_{side}_hi")),
                    f"{side}_median": _fill(F.col(f"_{side}_med")[0])})
    return Family("signed_extremes", aggs, out, quantiles)


# ----------------------------------------------------------- standalone queries
def _profile(tx: DataFrame, family: Family) -> DataFrame:
    return run_families(prepare(tx), [family])


def amount_stats(tx: DataFrame) -> DataFrame:
    """Count, sum, mean, deviation, extremes and exact quartiles of amounts."""
    return _profile(tx, amount_stats_family())


def signed_stats(tx: DataFrame) -> DataFrame:
    """Count, sum, mean and deviation of incoming and outgoing amounts, and their balance."""
    return _profile(tx, signed_stats_family())


def code_diversity(tx: DataFrame) -> DataFrame:
    """Distinct categories and types, and the share of rows without a terminal."""
    return _profile(tx, code_diversity_family())


def time_profile(tx: DataFrame) -> DataFrame:
    """Hour of day mean and spread, weekend and day-part shares, months active."""
    return _profile(tx, time_profile_family())


def weekday_shares(tx: DataFrame) -> DataFrame:
    """Share of rows on each weekday, Monday first."""
    return _profile(tx, weekday_shares_family())


def activity_span(tx: DataFrame) -> DataFrame:
    """Whole days between first and last row, and rows and amount per active day."""
    return _profile(tx, activity_span_family())


def weekend_contrast(tx: DataFrame) -> DataFrame:
    """Mean amount on weekends against weekdays, and their difference."""
    return _profile(tx, weekend_contrast_family())


def bucket_shares(tx: DataFrame) -> DataFrame:
    """Share of rows in each of the six signed amount bands."""
    return _profile(tx, bucket_shares_family())


def signed_extremes(tx: DataFrame) -> DataFrame:
    """Smallest, largest and median incoming and outgoing amounts."""
    return _profile(tx, signed_extremes_family())


def hour_shares(tx: DataFrame) -> DataFrame:
    """Long form: one row per customer and hour 0-23 with that hour's share."""
    wide = _profile(tx, hour_shares_family())
    cells = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"hour_share_{h}").alias("share"))
                      for h in range(24)])
    return wide.select(ENTITY, F.inline(cells))


def amount_bands(tx: DataFrame) -> DataFrame:
    """Each distinct non-null amount with its band."""
    return (tx.select("amount").where(F.col("amount").isNotNull()).distinct()
            .select("amount", amount_band("amount").alias("band")))


def calendar_flags(tx: DataFrame) -> DataFrame:
    """Each distinct valid time with hour, weekday, month, weekend flag and day part."""
    t = F.col("t")
    return (tx.select(F.col("tr_datetime").alias("t")).where(t.isNotNull()).distinct()
            .select("t", hour_of(t).alias("hour"), weekday_of(t).alias("weekday"),
                    month_of(t).alias("month"), is_weekend(t).alias("is_weekend"),
                    day_part(hour_of(t)).alias("day_part")))


def customer_segments(tx: DataFrame) -> DataFrame:
    """Long form for dashboards: rows per customer, split, label, amount band and day part.

    A missing amount or time counts as 'unknown'; combinations without rows are absent.
    """
    unknown = F.lit("unknown")
    return (tx.groupBy(ENTITY, "split", "gender", F.coalesce(amount_band("amount"), unknown).alias("band"),
                       F.coalesce(day_part(hour_of("tr_datetime")), unknown).alias("day_part"))
            .agg(F.count(F.lit(1)).alias("n")))

"""Category features: fitted top codes, the per (customer, code) aggregate that
feeds pivots, time profiles, depth and entropy, unseen codes and the
code-to-description dictionaries.

Code lists are fitted on the training split, collected (they are bounded by
the list size) and frozen, so every split gets the same schema. The
(customer, code) aggregate is computed once; grouping by code as well as
customer spreads a hot customer over its codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ENTROPY_EPS, EPS
from cardpulse.operators.joins import lookup_side
from cardpulse.operators.profiles import ENTITY, prepare
from cardpulse.operators.quantiles import quantiles_by_size

MAX_LIST = 10_000


def code_counts(tx: DataFrame, code: str, split: str | None = "train") -> DataFrame:
    """Row count per code (repeats included), optionally within one split."""
    rows = tx if split is None else tx.where(F.col("split") == split)
    return rows.groupBy(code).agg(F.count(F.lit(1)).alias("rows"))


def ranked_codes(tx: DataFrame, code: str, k: int, split: str | None = "train") -> DataFrame:
    """The k codes with most rows, rank 1 first; ties go to the smaller code.

    The ranking runs on the code-grain counts, whose size is the number of codes.
    """
    if not 0 < k <= MAX_LIST:
        raise ValueError(f"list size must be in 1..{MAX_LIST}")
    order = Window.orderBy(F.desc("rows"), F.asc(code))
    return (code_counts(tx, code, split)
            .select(code, "rows", F.row_number().over(order).cast("int").alias("rank"))
            .where(F.col("rank") <= k))


def fit_top_codes(tx: DataFrame, code: str, k: int, split: str | None = "train") -> list[int]:
    """The fitted code list, most frequent first (a bounded driver-side list)."""
    rows = ranked_codes(tx, code, k, split).orderBy("rank").collect()
    return [int(r[code]) for r in rows]


def top_codes_report(tx: DataFrame, mcc_k: int = 60, mcc_detail_k: int = 20, type_k: int = 25) -> DataFrame:
    """The three fitted lists as (list, rank, code, rows)."""
    mcc = ranked_codes(tx, "mcc_code", max(mcc_k, mcc_detail_k))
    tr = ranked_codes(tx, "tr_type", type_k)

    def as_list(df: DataFrame, code: str, name: str, k: int) -> DataFrame:
        return df.where(F.col("rank") <= k).select(
            F.lit(name).alias("list"), "rank", F.col(code).cast("int").alias("code"),
            F.col("rows").cast("bigint").alias("rows"))

    return (as_list(mcc, "mcc_code", f"mcc{mcc_k}", mcc_k)
            .unionByName(as_list(mcc, "mcc_code", f"mcc{mcc_detail_k}", mcc_detail_k))
            .unionByName(as_list(tr, "tr_type", f"tr{type_k}", type_k)))


# ------------------------------------------------------------ (customer, code)
def code_grain(tx: DataFrame, code: str, detail_codes: list[int] | None = None, details: bool = True,
               large: list[int] | None = None) -> DataFrame:
    """One row per (customer, code) with the statistics every category feature uses.

    ``detail_codes`` limits the costlier statistics (exact quartiles, day parts)
    to the codes that need them; other codes get nulls there, and without
    ``details`` all codes get null quartiles. Quartiles come
    from the bucketed quantile operator, so a hot (customer, code) pair is
    never ordered whole in one task; if the ``large`` customers are known, only
    theirs do.
    """
    p = prepare(tx) if "day_part" not in tx.columns else tx
    a, t_ok = F.col("amount"), F.col("tr_datetime").isNotNull()
    detail = F.col(code).isin(*detail_codes) if detail_codes else F.lit(details)
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(a).alias("cnt"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("std"),
        F.max(a).alias("max_a"),
        F.count_if(a < 0).alias("neg_rows"),
        F.sum(F.col("gender").cast("bigint")).alias("label_sum"),
        F.avg(F.when(detail & t_ok, F.col("is_weekend").cast("double"))).alias("weekend"),
    ]
    for part in ("morning", "afternoon", "evening", "night"):
        aggs.append(F.avg(F.when(detail & t_ok, (F.col("day_part") == part).cast("double"))).alias(part))
    grain = p.groupBy(ENTITY, code).agg(*aggs)
    if not details:
        return grain.withColumn("q", F.lit(None).cast("array<double>"))
    q = quantiles_by_size(tx.where(detail), [ENTITY, code], {"q": (a, [0.25, 0.5, 0.75])}, ENTITY, large)
    return grain.join(q, [ENTITY, code], "left")


def entity_totals(tx: DataFrame) -> DataFrame:
    """Per customer: non-null amounts and all rows, the denominators of shares."""
    return tx.groupBy(ENTITY).agg(F.count("amount").alias("tx_count"), F.count(F.lit(1)).alias("n_all"))


def _spine(totals: DataFrame, code: str, codes: list[int]) -> DataFrame:
    """Every customer paired with every fitted code, by exploding a literal list."""
    return totals.select("*", F.explode(F.array(*[F.lit(int(c)) for c in codes])).alias(code))


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def pivot_long(tx: DataFrame, code: str, codes: list[int], with_std: bool) -> DataFrame:
    """Long form of the count/mean/(std)/share pivot over fitted codes."""
    stats = code_grain(tx, code, details=False).where(F.col(code).isin(*codes))
    grid = _spine(entity_totals(tx), code, codes).join(stats, [ENTITY, code], "left")
    cols = [ENTITY, F.col(code).cast("int").alias(code),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"), _z(F.col("mean")).alias("mean")]
    if with_std:
        cols.append(_z(F.col("std")).alias("std"))
    cols.append((F.coalesce(F.col("cnt"), F.lit(0)) / (F.col("tx_count") + F.lit(EPS))).alias("share"))
    return grid.select(*cols)


def mcc_pivot(tx: DataFrame, codes: list[int]) -> DataFrame:
    return pivot_long(tx, "mcc_code", codes, with_std=True)


def type_pivot(tx: DataFrame, codes: list[int]) -> DataFrame:
    return pivot_long(tx, "tr_type", codes, with_std=False)


def _detail_grid(tx: DataFrame, codes: list[int]) -> DataFrame:
    stats = code_grain(tx, "mcc_code", detail_codes=codes).where(F.col("mcc_code").isin(*codes))
    return _spine(entity_totals(tx), "mcc_code", codes).join(stats, [ENTITY, "mcc_code"], "left")


def mcc_time_profile(tx: DataFrame, codes: list[int]) -> DataFrame:
    """Day-part and weekend shares and amount quartiles within each fitted category."""
    g = _detail_grid(tx, codes)
    return g.select(ENTITY, F.col("mcc_code").cast("int").alias("mcc_code"),
                    *[_z(F.col(p)).alias(f"{p}_ratio") for p in ("morning", "afternoon", "evening", "night")],
                    _z(F.col("weekend")).alias("weekend_ratio"),
                    _z(F.col("q")[0]).alias("q25"), _z(F.col("q")[1]).alias("median"),
                    _z(F.col("q")[2]).alias("q75"))


def depth_columns(n_all: Column) -> dict[str, Column]:
    """mcc depth statistics from (customer, code) columns and the customer's row count."""
    std, mean = _z(F.col("std")), _z(F.col("mean"))
    return {
        "neg_ratio": _z(F.try_divide(F.col("neg_rows"), F.col("n_rows"))),
        "max_amount": _z(F.col("max_a")),
        "amount_cv": std / (F.abs(mean) + F.lit(EPS)),
        "cnt_ratio": _z(F.try_divide(F.col("n_rows"), n_all)),
    }


def mcc_depth(tx: DataFrame, codes: list[int]) -> DataFrame:
    """Spending share, largest amount, variation and weight of each fitted category."""
    g = _detail_grid(tx, codes)
    cols = depth_columns(F.col("n_all"))
    return g.select(ENTITY, F.col("mcc_code").cast("int").alias("mcc_code"),
                    *[v.alias(k) for k, v in cols.items()])


# ------------------------------------------------------------------- entropy
def entropy_of_counts(counts: Column, total: Column) -> Column:
    """-sum p*log2(p + 1e-9) over an array of counts, p = count / total.

    ``total`` is a column already computed: an expression would be evaluated anew for each count."""
    return -F.aggregate(counts, F.lit(0.0),
                        lambda acc, x: acc + (x / total) * F.log2(x / total + F.lit(ENTROPY_EPS)))


def entropy_from_grain(grain: DataFrame, name: str) -> DataFrame:
    """Per customer entropy from a (customer, code, n_rows) table; lists are bounded by the codes."""
    return (grain.groupBy(ENTITY).agg(F.collect_list("n_rows").alias("_ns"), F.sum("n_rows").alias("_n_all"))
            .select(ENTITY, entropy_of_counts(F.col("_ns"), F.col("_n_all")).alias(name)))


def category_entropy(tx: DataFrame) -> DataFrame:
    """Entropy of each customer's mix of categories and of types (all rows)."""
    out = None
    for code, name in (("mcc_code", "mcc_entropy"), ("tr_type", "tr_type_entropy")):
        grain = tx.groupBy(ENTITY, code).agg(F.count(F.lit(1)).alias("n_rows"))
        e = entropy_from_grain(grain, name)
        out = e if out is None else out.join(e, ENTITY, "full")
    return out.select(ENTITY, "mcc_entropy", "tr_type_entropy")


# ------------------------------------------------------------ unseen codes
def unseen_codes(tx: DataFrame) -> DataFrame:
    """Codes of the validation and test splits that never occur in training."""
    parts = []
    for dict_name, code in (("mcc", "mcc_code"), ("tr", "tr_type")):
        seen = tx.where(F.col("split") == "train").select(code).distinct()
        other = tx.where(F.col("split").isin("val", "test"))
        missing = other.join(lookup_side(seen, seen.count()), code, "left_anti")
        parts.append(missing.groupBy("split", code)
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ENTITY).alias("customers"))
                     .select("split", F.lit(dict_name).alias("dict"), F.col(code).cast("int").alias("code"),
                             F.col("rows").cast("bigint"), F.col("customers").cast("bigint")))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------ dictionaries
def first_description(raw_train: DataFrame, code: str, text: str) -> DataFrame:
    """Per code: its text on the earliest row by time.

    Null times sort last; on equal times a null text comes first, then texts in
    code-point order. ``raw_train`` has a parsed ``t`` column.
    """
    key = F.struct(F.col("t").isNull(), F.col("t"), F.col(text).isNotNull(), F.col(text))
    # A code has few distinct texts: only the earliest row of each can win.
    return raw_train.groupBy(code, text).agg(F.min("t").alias("t")).groupBy(code).agg(F.min_by(F.col(text), key).alias("description"))


def code_dictionary(raw: DataFrame) -> DataFrame:
    """The category and type dictionaries of the training rows as (dict, code, description)."""
    from cardpulse.functions import parse_time

    train = raw.where(F.col("split") == "train").select(
        "mcc_code", "mcc_code_desc", "tr_type", "tr_type_desc", parse_time("tr_datetime").alias("t"))
    mcc = first_description(train, "mcc_code", "mcc_code_desc").select(
        F.lit("mcc").alias("dict"), F.col("mcc_code").cast("int").alias("code"), "description")
    tr = first_description(train, "tr_type", "tr_type_desc").select(
        F.lit("tr").alias("dict"), F.col("tr_type").cast("int").alias("code"), "description")
    return mcc.unionByName(tr)

"""Customer spine and input validation of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import is_blank_text, parse_time

ENTITY = "customer_id"


# The splits of the feed; any other value is rejected.
SPLITS = ["train", "val", "test"]


def split_code(split) -> Column:
    """0, 1, 2 for train, val, test; an unknown split fails the job."""
    s = F.col(split) if isinstance(split, str) else split
    expr = F.when(s == SPLITS[0], F.lit(0))
    for i, name in enumerate(SPLITS[1:], start=1):
        expr = expr.when(s == name, F.lit(i))
    return expr.otherwise(F.raise_error(F.concat(F.lit("unknown split "), F.coalesce(s, F.lit("NULL")))))


def split_name(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in SPLITS]), code + 1)


def label_aggregates() -> list[Column]:
    """What ``labels_of`` needs of each customer's rows.

    Splits are aggregated as small integers so that the aggregate keeps
    fixed-width buffers and runs as a hash aggregate with map-side combining.
    """
    return [F.min("gender").alias("g_lo"), F.max("gender").alias("g_hi"),
            F.min(split_code("split")).alias("s_lo"), F.max(split_code("split")).alias("s_hi")]


def labels_of(per_customer: DataFrame) -> DataFrame:
    """(customer_id, gender, split, n_rows) from ``label_aggregates`` and n_rows of each customer.

    A customer with two labels or two splits makes the job fail when it runs."""
    bad = (F.col("g_lo") != F.col("g_hi")) | (F.col("s_lo") != F.col("s_hi"))
    msg = F.concat(F.lit("customer "), F.col(ENTITY).cast("string"), F.lit(" has conflicting label or split"))
    return per_customer.select(
        ENTITY, F.when(bad, F.raise_error(msg)).otherwise(F.col("g_lo")).cast("int").alias("gender"),
        split_name(F.col("s_lo")).alias("split"), F.col("n_rows").cast("bigint"))


def customer_labels(tx: DataFrame) -> DataFrame:
    """One row per customer with label, split and row count; see ``labels_of``."""
    return labels_of(tx.groupBy(ENTITY).agg(*label_aggregates(), F.count(F.lit(1)).alias("n_rows")))


def input_quality_report(raw: DataFrame) -> DataFrame:
    """Per split: rows, customers, repeated rows and each kind of dirty value."""
    t = parse_time("tr_datetime")
    a = F.col("amount")
    counts = raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ENTITY).alias("customers"),
        F.count_if(t.isNull()).alias("bad_time"),
        F.count_if(a.isNull()).alias("null_amount"),
        F.count_if(F.isnan(a)).alias("nan_amount"),
        F.count_if(F.col("term_id").isNull()).alias("missing_term"),
        F.count_if(is_blank_text("mcc_code_desc", exact=True)).alias("blank_mcc_desc"),
        F.count_if(is_blank_text("tr_type_desc", exact=True)).alias("blank_tr_desc"))
    # Grouping normalises NaN and treats nulls as equal, as the repeat count requires.
    copies = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy("split").agg(F.sum(F.col("_c") - 1).alias("repeated_rows")))
    cols = ["rows", "customers", "repeated_rows", "bad_time", "null_amount", "nan_amount",
            "missing_term", "blank_mcc_desc", "blank_tr_desc"]
    return (counts.join(copies, "split", "left")
            .select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))

"""The raw transaction feed: declared schema, name-bound reading, cleaning,
validation and the typed table partitioned by split."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.functions import clean_amount, parse_time

# The raw feed as delivered: times are text, amounts may be NaN, descriptions are dirty.
RAW_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("tr_datetime", T.StringType()),
    T.StructField("mcc_code", T.IntegerType()),
    T.StructField("mcc_code_desc", T.StringType()),
    T.StructField("tr_type", T.IntegerType()),
    T.StructField("tr_type_desc", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("term_id", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The cleaned table every feature operator reads.
CLEAN_COLUMNS = ["customer_id", "tr_datetime", "mcc_code", "tr_type", "amount",
                 "term_id_missing", "gender", "split"]


#: What an import needs of each file; the split is the file's own name.
DELIVERED_COLUMNS = ["customer_id", "tr_datetime", "mcc_code", "tr_type", "amount", "term_id", "gender"]

#: Quotes are doubled inside quoted text and backslashes are plain, so any text keeps to its field.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed with the declared schema, binding columns by name."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(RAW_COLUMNS)


def delivered_splits(spark: SparkSession, folder: str) -> list[str]:
    """The names, without ending, of the CSV files in ``folder``. A file may be a folder of part files."""
    root = folder.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(root)
    inside = F.element_at(F.split(F.col("path"), re.escape(root.split("/")[-1]) + "/"), -1)
    return sorted(r[0] for r in files.select(F.regexp_extract(inside, r"^([^/]+)\.csv(/|$)", 1)).distinct().collect() if r[0])


def read_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery of one header CSV per split: the needed columns by name, and ``split`` from the file's name.

    Columns may come in any order, and others are ignored. A file without a needed column fails, and so does a part
    file whose header differs from those of its set. A file is read by one task, as only its reader can tell a line
    break in a text from the end of a row; large splits should come as sets of part files."""
    splits = delivered_splits(spark, folder)
    if not splits:
        raise ValueError(f"no CSV files in {folder}")
    parts = []
    for split in splits:
        path = f"{folder.rstrip('/')}/{split}.csv"
        text = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)
        missing = [c for c in DELIVERED_COLUMNS if c not in text.columns]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
        parts.append(text.select(*[F.col(c).cast(RAW_SCHEMA[c].dataType).alias(c) for c in DELIVERED_COLUMNS], F.lit(split).alias("split")))
    return reduce(DataFrame.unionAll, parts)


def clean(raw: DataFrame) -> DataFrame:
    """Typed, cleaned transactions: parsed time, NaN-free amount, terminal flag.

    Descriptions are dropped; every row is kept, repeats included.
    """
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        parse_time("tr_datetime").alias("tr_datetime"),
        F.col("mcc_code").cast("int").alias("mcc_code"),
        F.col("tr_type").cast("int").alias("tr_type"),
        clean_amount("amount").alias("amount"),
        F.col("term_id").isNull().cast("int").alias("term_id_missing"),
        F.col("gender").cast("int").alias("gender"),
        F.col("split").alias("split"),
    )


def conflicting_customers(tx: DataFrame) -> DataFrame:
    """Customers with more than one label or more than one split."""
    return (tx.groupBy("customer_id")
            .agg(F.min("gender").alias("g_lo"), F.max("gender").alias("g_hi"),
                 F.min("split").alias("s_lo"), F.max("split").alias("s_hi"))
            .where((F.col("g_lo") != F.col("g_hi")) | (F.col("s_lo") != F.col("s_hi"))))


def assert_consistent(tx: DataFrame) -> None:
    """Fail when a customer has two labels or appears in two splits.

    Reads only the three columns involved; partial aggregation keeps the hot
    customer's work spread over the map tasks.
    """
    bad = conflicting_customers(tx.select("customer_id", "gender", "split")).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["customer_id"]) for r in bad)
        raise ValueError(f"customers with conflicting label or split: {ids}")


def write_partitioned(tx: DataFrame, path: str) -> None:
    """Write the cleaned table as Parquet partitioned by split.

    Repartitioning by split alone would put each split in one task, so rows keep
    their scan partitioning and each task writes its own file per split.
    """
    tx.select(CLEAN_COLUMNS).write.mode("errorifexists").partitionBy("split").parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(CLEAN_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's parallelism when the scan yields
    fewer partitions (a small input stored as one row group).

    A large input already has many scan partitions and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def stage(tx: DataFrame, path: str) -> DataFrame:
    """Write cleaned transactions once and read them back.

    Jobs with many branches then scan a typed, columnar, split-partitioned
    table instead of parsing the raw text in every branch, and the lineage of
    each branch starts at the written table.
    """
    write_partitioned(tx, path)
    return read_partitioned(tx.sparkSession, path)

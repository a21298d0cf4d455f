"""Intermediate tables in the shared folder: they cut lineage, survive a lost
executor, and give Spark their size on disk, from which it picks joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import run_dir


_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let tasks hand at most about 8 MB at once to Python in this session, however long the texts are.

    Each task holds a batch several times over, in the JVM and in Python. A limit that the session sets stays."""
    if spark.conf.get(_BATCH, None) is None:
        spark.conf.set(_BATCH, _BATCH_BYTES)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    small_batches(spark)
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, by: str = "row") -> DataFrame:
    """Stage ``df`` with a column that tells its rows apart, repeated ones too.

    The number holds the partition in its upper bits and the position in it below."""
    return stage(df.withColumn(by, F.monotonically_increasing_id()), name)


def with_rank(table: DataFrame, by: str = "row", rank: str = "rank") -> DataFrame:
    """Add a column ``rank``, the 0-based position of each row of a ``numbered`` table in the whole.

    Only one count per partition reaches Spark's driver."""
    spark = table.sparkSession
    part = F.shiftright(F.col(by), 33)
    sizes = table.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before, starts = 0, []
    for r in sizes:
        starts.append((r["_part"], before))
        before += r["count"]
    starts = F.broadcast(spark.createDataFrame(starts, "_part bigint, _before bigint"))
    return (table.withColumn("_part", part).join(starts, "_part")
            .withColumn(rank, F.col("_before") + F.col(by).bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before"))

"""Times without a zone, lenient text parsing, and reuse of written score tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse.functions.scalar import epoch_micros, is_blank_text, parse_time
from cardpulse.operators.profiles import activity_span, time_profile
from cardpulse.sources.scores import input_key


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _tx(spark, times):
    rows = spark.createDataFrame([(1, 10.0, t) for t in times], "customer_id int, amount double, t string")
    return rows.select("customer_id", "amount", parse_time("t").alias("tr_datetime"))


def test_active_days_ignore_the_change_to_winter_time(new_york):
    tx = _tx(new_york, ["2024-11-02 12:00:00", "2024-11-03 11:30:00"])
    assert activity_span(tx).first().active_days == 0


def test_epoch_micros(spark):
    t = F.expr("TIMESTAMP_NTZ'1969-12-31 23:59:58.250001'")
    assert spark.range(1).select(epoch_micros(t)).first()[0] == -1_749_999


def test_no_valid_time_gives_no_months(spark):
    assert time_profile(_tx(spark, [None])).first().month_nunique == 0


def test_time_with_a_line_break_is_no_time(spark):
    assert _tx(spark, ["2024-01-01 10:00:00\n"]).first().tr_datetime is None


def test_any_white_space_around_a_missing_description(spark):
    rows = spark.createDataFrame([("\tNaN\u00a0",), (" nan\n",), ("nan x",)], "s string")
    assert [r[0] for r in rows.select(is_blank_text("s")).collect()] == [True, True, False]


def test_input_key_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    first = input_key(spark, path)
    assert input_key(spark, path) == first
    spark.range(4).write.mode("overwrite").parquet(path)
    assert input_key(spark, path) != first

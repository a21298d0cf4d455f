"""Import of deliveries with one CSV file per split."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from cardpulse.plans import jobs

COLUMNS = ["customer_id", "tr_datetime", "mcc_code", "mcc_code_desc", "tr_type", "tr_type_desc", "amount", "term_id", "gender"]


def write(path, rows, columns=COLUMNS):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.DictWriter(f, columns, extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)


def row(customer, **values):
    return {"customer_id": customer, "tr_datetime": "2021-03-04 05:06:07", "mcc_code": 5411, "mcc_code_desc": "shop", "tr_type": 1010,
            "tr_type_desc": "sale", "amount": -12.5, "term_id": "T1", "gender": 1} | values


# Texts made up to break a CSV reader.
HARD = ['say "hi", all', 'back\\slash\\', 'two\nlines', 'win\r\nlines', '"', '\\"', ',,,', ' padded ', '\\', 'a\\",b', "it's", '""', "#no comment"]


def test_texts_never_shift_columns_and_the_split_is_the_file_name(spark, tmp_path):
    rows = [row(i, mcc_code_desc=text, tr_type_desc=text[::-1], term_id=text) for i, text in enumerate(HARD)]
    write(tmp_path / "train.csv", rows + rows[:2])
    write(tmp_path / "hold.out.csv", [row(100)], ["gender", "term_id", "amount", "extra", *COLUMNS[:6]])
    write(tmp_path / "test.csv" / "part-0.csv", [row(200)])
    write(tmp_path / "test.csv" / "part-1.csv", [row(201), row(201)])
    got = jobs.import_split_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((x.customer_id, x.split) for x in got) == sorted(
        [(r["customer_id"], "train") for r in rows + rows[:2]] + [(100, "hold.out"), (200, "test"), (201, "test"), (201, "test")])
    assert {tuple(x)[1:7] for x in got} == {(dt.datetime(2021, 3, 4, 5, 6, 7), 5411, 1010, -12.5, 0, 1)}


def test_missing_and_impossible_values(spark, tmp_path):
    write(tmp_path / "val.csv", [row(1, tr_datetime="", amount="", term_id=""), row(2, tr_datetime="2021-02-30 00:00:00", amount="NaN", term_id=" "),
                                 row(3, tr_datetime=" 2021-03-04 05:06:07", amount=1e-7, term_id="NaN")])
    got = {x.customer_id: (x.tr_datetime, x.amount, x.term_id_missing) for x in jobs.import_split_files(spark, str(tmp_path)).collect()}
    assert got == {1: (None, None, 1), 2: (None, None, 0), 3: (None, 1e-7, 0)}


def test_a_file_without_a_needed_column_fails(spark, tmp_path):
    write(tmp_path / "train.csv", [row(1)])
    write(tmp_path / "val.csv", [row(2)], [c for c in COLUMNS if c != "amount"])
    with pytest.raises(ValueError, match=r"val\.csv lacks columns \['amount'\]"):
        jobs.import_split_files(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no CSV files"):
        (tmp_path / "none").mkdir()
        jobs.import_split_files(spark, str(tmp_path / "none"))


def test_part_files_with_another_header_fail(spark, tmp_path):
    write(tmp_path / "train.csv" / "part-0.csv", [row(1)])
    write(tmp_path / "train.csv" / "part-1.csv", [row(2)], COLUMNS[::-1])
    with pytest.raises(Exception, match="(?i)header"):
        jobs.import_split_files(spark, str(tmp_path)).collect()

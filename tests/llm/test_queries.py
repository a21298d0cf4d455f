from __future__ import annotations

import hashlib
import re

from cardpulse.llm import queries
from tests.conftest import scale_dir


def test_secret_digests(spark):
    folder = scale_dir("sf0.01")
    rows = {x.doc_id: x for x in queries.secret_spans(spark, folder).collect()}
    found = 0
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        keys = [f"access:{m.start()}:{m.end()}" for m in re.finditer("AKIA[A-Z0-9]{12,}", doc.text)]
        row = rows[doc.doc_id]
        assert row.n_access == len(keys)
        assert [s for s in row.spans.split(",") if s.startswith("access")] == keys
        base = [s for s in row.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        found += len(base)
        assert len(base) == row.n_assign + row.n_access + row.n_hex
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert found


def test_every_document_has_a_row(spark):
    folder = scale_dir("odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.document_quality, queries.metadata_shards, queries.duplicate_texts, queries.token_table, queries.document_likelihoods,
                  queries.repetitive_texts):
        assert query(spark, folder).count() == n
    assert queries.page_articles(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()

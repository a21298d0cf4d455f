from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardpulse.llm.subwords import WordEncoder
from cardpulse.llm.token_files import pack_codes, read_token_files, token_at, unpack_codes, write_token_files
from cardpulse.session import run_dir
from tests.llm.texts import ODD, prose, table


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_once_give_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    r = random.Random(3)
    bits = [" ", " ", " ", "  ", "\n", "\t", " ", "　", "\x1c", "a", "Don't", "'s", "12", "é", "é", "̈", "!", "ΑΣ", "\0", "中文", "🙂", ".", ",", "Σ", "a", "\u2003", "\u00a0", "\u2019", "=", "\u0338", "\x85", "\r\n", "_"]
    texts = ODD[1:] + ["".join(r.choice(bits) for _ in range(r.randint(1, 30))) for _ in range(5000)]
    codes = WordEncoder(path)
    codes.IDS = 500
    got = [np.frombuffer(x, codes.dtype).tolist() for a in range(0, len(texts), 100) for x in codes.encode(pa.array(texts[a:a + 100]))]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("top", [1, 255, 256, 50_000, 1 << 24, (1 << 32) - 1])
def test_any_token_is_read_directly(top):
    r = np.random.default_rng(top)
    ids = np.where(r.random(3000) < 0.5, r.integers(0, min(top, 300) + 1, 3000), r.integers(0, top + 1, 3000)).astype("<u4")
    levels, marks, ranks = pack_codes(ids)
    assert unpack_codes(levels, marks).tolist() == ids.tolist()
    assert [token_at(levels, marks, ranks, i) for i in range(len(ids))] == ids.tolist()


def test_documents_come_back_in_order(spark):
    r = random.Random(2)
    docs = table(spark, ODD + [prose(r, r.randint(1, 60)) for _ in range(60)])
    path, name = run_dir(spark, "test-token-files"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, path, name, row_tokens=200)
    plain = Tokenizer.from_file(name)
    plain.encode_special_tokens = True
    want, start = [], 0
    for row in sorted(docs.collect(), key=lambda x: x.doc_id):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 0]
        want.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    got = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [(x.doc_id, x.start, x.n_tokens, np.frombuffer(x.token_ids, "<u4").tolist()) for x in got] == want


def test_no_documents(spark):
    path = run_dir(spark, "test-token-files")
    write_token_files(table(spark, ["a"]).limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_token_files(spark, path).count() == 0

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cardpulse.llm.packing import pack, served
from tests.llm.texts import ODD, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shares_are_whole_grow_and_stay_within_a_few_tokens():
    totals = np.array([1, 2, 3, 1, 700, 90_000, 31, 45_000])
    at = np.arange(0, totals.sum() + 1)
    done = served(at, totals)
    assert (done.sum(1) == at).all()
    assert (np.diff(done, axis=0) >= 0).all()
    assert np.abs(done - at[:, None] * totals / totals.sum()).max() < 2


def test_every_token_lies_in_one_piece_and_windows_are_full(spark):
    r = random.Random(4)
    docs = table(spark, ODD + [prose(r, r.choice([1, 5, 40, 900])) for _ in range(90)])
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    want = {x.doc_id: [*plain.encode(x.text or "", add_special_tokens=False).ids, 1] for x in docs.collect()}
    source = {x.doc_id: x.source for x in docs.collect()}
    for queues in (64, 3):
        pieces = pack(docs, PATH, window=256, queues=queues).collect()
        got, windows = defaultdict(list), defaultdict(list)
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
            got[p.doc_id] += np.frombuffer(p.token_ids, "<u4").tolist()
            windows[p.sequence_id].append((p.offset, p.length, source[p.doc_id]))
        assert got == want
        total = sum(map(len, want.values()))
        assert sorted(windows) == list(range(-(-total // 256)))
        for k, parts in windows.items():
            end = 0
            for offset, length, _ in sorted(parts):
                assert offset == end
                end += length
            assert end == min(256, total - 256 * k)
    share = Counter()
    for i, ids in want.items():
        share[source[i]] += len(ids) / total
    whole = pack(docs, PATH, window=256).collect()
    for k in range(total // 256):
        for s, part in share.items():
            assert abs(sum(p.length for p in whole if p.sequence_id == k and source[p.doc_id] == s) - 256 * part) < 3


def test_each_of_many_sources_is_spread_evenly(spark):
    r = random.Random(6)
    docs = table(spark, [prose(r, r.choice([20, 60, 900])) for _ in range(120)]).selectExpr("doc_id", "text", "concat('site', doc_id % 40) source")
    source = {x.doc_id: x.source for x in docs.collect()}
    pieces = pack(docs, PATH, window=1024, queues=4).collect()
    share, windows, total = Counter(), Counter(), sum(p.length for p in pieces)
    for p in pieces:
        share[source[p.doc_id]] += p.length / total
        windows[p.sequence_id, source[p.doc_id]] += p.length
    assert len(share) == 40 and total > 10 * 1024
    assert all(abs(windows[k, s] - 1024 * part) < 6 for k in range(total // 1024) for s, part in share.items())


def test_no_documents_and_repeated_rows(spark):
    assert pack(table(spark, ["a"]).limit(0), PATH).count() == 0
    twice = table(spark, ["a b c"]).union(table(spark, ["a b c"]))
    assert sum(p.length for p in pack(twice, PATH).collect()) == 8

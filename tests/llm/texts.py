"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, component_id string, shard string"


def word(r: random.Random) -> str:
    return "".join(r.choice(["th", "er", "on", "an", "re", "é", "ß", "st", "in"]) for _ in range(r.randint(1, 4)))


def prose(r: random.Random, n: int) -> str:
    return " ".join(word(r) for _ in range(n))


ODD = [None, "", " ", "\n\t ", "a", "a  b   c \n ", "Zwei Wörter", "x" * 5000, "  <|endoftext|> 12 \n \n 3", "naïve\r\nnaïve", "\0a \0"]


def table(spark, texts: list, first: int = 0):
    """Documents with the given texts, half of them from one source, and columns that clash with results."""
    rows = [(first + i, t, None if i % 7 == 3 else "en", None if i % 11 == 5 else f"src{i % 8 if i % 2 else 0}",
             len(t or ""), "kept", "component", "shard") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)

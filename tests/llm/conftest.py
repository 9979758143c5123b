from __future__ import annotations

import pytest

# Texts made up for these tests: null, empty, blank, repeated, short and very long ones.
WORDS = "the of and to in is that for with be harbour ship sails north coast wind over water long boat".split()


def prose(start: int, count: int) -> str:
    """Some words that differ from one start to another."""
    return " ".join(f"{WORDS[(start * 7 + i * i) % len(WORDS)]}{'' if i % 3 else start % 97}" for i in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    copies = ["line one\nline two\nline three\nline four", "x\nx\nx\nx\nx\nx", "äöü ÄÖÜ\nß 日本\n\n\n\n", prose(3, 90)]
    return [None, "", "   \n ", None, *copies, *copies, "one", "A b", prose(3, 90) + " end", prose(5, 40_000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with ids, sources and columns whose names the operators use themselves."""
    sources = ["b", None, "a", "ä"]
    rows = [(i, t, "en", sources[i % 4], -1, -2, "s", i) for i, t in enumerate(odd_texts)]
    schema = "doc_id long, text string, lang string, source string, shard int, slot int, words string, doc long"
    return spark.createDataFrame(rows, schema).repartition(3)

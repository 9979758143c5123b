from __future__ import annotations

import hashlib
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm import jobs, word_pieces

# Made-up mixtures of scripts, marks, separators and special tokens.
ALPHABETS = ("abcdehinorst", "aAbB'st re'VE ll\n\t 01.,-", "äöüßÄΣσςİıéÉ日本𝒳😀 ́̀‍\x1c\x85", "<|endoftext|> <|startoftext|> ab")


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(path: str, texts: list[str | None]) -> list[tuple[list[int], str]]:
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    return [(found, library.decode(found, skip_special_tokens=False)) for found in ids]


def test_ids_and_texts_are_those_of_the_library(spark, tokenizer_file, odd_texts, monkeypatch):
    monkeypatch.setattr(word_pieces, "PIECES_REMEMBERED", 300)
    monkeypatch.setattr(word_pieces, "TEXTS_AT_ONCE", 100)
    draw = random.Random(5)
    texts = [*odd_texts, "a" * 5000, "ab" * 5000 + "!" * 999, "x<|endoftext|>Y", "<|endoftext|>" * 3]
    for i in range(3000):
        letters = ALPHABETS[i % 4] + ALPHABETS[draw.randrange(4)] * (i % 5 == 0)
        texts.append("".join(draw.choice(letters) for _ in range(draw.randrange(50))) + "<|endoftext|>" * (i % 9 == 0))
    pieces = word_pieces.WordPieces.from_file(tokenizer_file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = docs.withColumn("tokens", word_pieces.encode(F.col("text"), pieces))
    found = found.withColumn("back", word_pieces.decode(F.col("tokens"), pieces)).orderBy("doc_id").collect()
    assert [(array("I", r["tokens"]).tolist(), r["back"]) for r in found] == expected(tokenizer_file, texts)
    assert docs.limit(0).select(word_pieces.encode(F.col("text"), pieces)).count() == 0


def test_job_on_stored_documents(spark, data_dir, tokenizer_file):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    found = {r["doc_id"]: r for r in jobs.encode_documents(spark, f"{data_dir}/odd").collect()}
    assert len(found) == len(docs)
    for (doc, _), (ids, text) in zip(docs, expected(tokenizer_file, [t for _, t in docs]), strict=True):
        digests = hashlib.sha256(array("I", ids).tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[doc]) == (doc, len(ids), *digests)


def test_other_kinds_of_tokenizer_are_refused(tokenizer_file):
    folder = os.path.dirname(tokenizer_file)
    with pytest.raises((ValueError, KeyError)):
        word_pieces.WordPieces.from_file(os.path.join(folder, "byte_bpe_50k.json"))

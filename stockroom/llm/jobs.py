"""The corpus operators bound to a folder of Parquet tables, with the parameters used in production."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (
    fingerprints,
    hard_negatives,
    hash_trees,
    licenses,
    line_windows,
    main_text,
    mixing,
    phrases,
    quality,
    repeats,
    sharding,
    warc,
    word_pieces,
)
from stockroom.llm.license_texts import NOTICES
from stockroom.session import checkpoint_dir, stored
from stockroom.llm.words import ascii_lower, count_words

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; equal texts share a shard and shards are near equal in bytes."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    sized = stored(sharding.measured(docs).drop("text"), "document-sizes")
    return sharding.shard_by_bytes(sized, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of three or more lines that occur earlier in the corpus."""
    return line_windows.remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at the target weights."""
    docs = table(spark, root, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    sized = stored(docs, "document-words")
    mixed = mixing.mix_sources(sized, SOURCE_WEIGHTS, sized.count())
    taken = F.col("epochs") * F.col("size") + F.col("part")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "epochs", "part")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among the documents it is linked to."""
    groups = fingerprints.near_duplicate_groups(table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances from the language references and the verdict for every document."""
    return quality.judge(table(spark, root, "documents"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and whether that makes it unfit for training."""
    found = phrases.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated", "item_ids")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with how much of its wording is there and where it starts."""
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    return licenses.find_licenses(table(spark, root, "documents"), notices)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without navigation, adverts and other surroundings."""
    extracted = main_text.extract(table(spark, root, "pages").select("page_id", "url", "html")).drop("html")
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and list the records read back from them."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is made of strings of 400 bytes that occur elsewhere, and what is left."""
    found = repeats.remove_repeats(table(spark, root, "documents"))
    kept = F.octet_length("kept").cast("long")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - kept).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is shifted, as noise the mining has to stand."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, root, "embeddings").withColumn("label", shifted)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer`` is a tokenizer file the driver can read, by default the one in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = word_pieces.WordPieces.from_file(path)
    encoded = table(spark, root, "documents").select("doc_id", word_pieces.encode(F.col("text"), pieces).alias("ids"))
    decoded = encoded.withColumn("decoded", word_pieces.decode(F.col("ids"), pieces))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def prove_documents(spark: SparkSession, root: str, block_levels: int = hash_trees.BLOCK_LEVELS) -> DataFrame:
    """A hash tree over all documents, checked against a copy in which some texts were changed.

    The copy has every fifth document, by a hash of its id, in lower case. Its changed texts must fail the check.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = hash_trees.row_digest(*fields, "text")
    found = F.when(changed, hash_trees.row_digest(*fields, ascii_lower(F.col("text")))).otherwise(leaf)
    return hash_trees.manifest(docs, leaf, found, block_levels=block_levels)

"""Find licence notices in a corpus: MinHash over overlapping windows retrieves templates, containment verifies.

A template is in a text if at least 80 % of its five-word shingles stand within one window of the text. Windows
are twice as long as the templates they are for and start at every half of their length, so each notice lies
whole in some window; templates are therefore handled in classes of similar length. Only shingles that occur in
some template of the class can ever agree with one, so all others are left out of a window before it is hashed.

Within a window, a contained template makes up at least a fifth of the remaining shingles: 0.8 of more than half
the class length, against at most two class lengths. With BANDS bands of one hash each, such a template is missed
with a probability of 0.8 ** BANDS, less than one in a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.phrases import positions, small
from stockroom.llm.words import plain_words
from stockroom.session import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 64


def shingle(words: str, at: Column) -> Column:
    """Hash of the shingle that starts at ``at``."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)])


def min_hashes(shingles: str) -> Column:
    """One (band, smallest hash) for each band."""

    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda one: F.xxhash64(F.lit(band), one)))

    return F.array(*[F.struct(F.lit(band).alias("band"), smallest(band).alias("hash")) for band in range(BANDS)])


def templates(notices: DataFrame, name: str = "license", text: str = "text") -> DataFrame:
    """``template`` number, ``license``, ``shingles`` and ``span`` (class length, a power of two) of each notice.

    Notices of fewer than SHINGLE_WORDS words have no shingle and can't be found; they are left out.
    """
    words = notices.select(F.col(name).alias("license"), plain_words(F.col(text)).alias("words"))
    cut = (
        words.filter(F.size("words") >= SHINGLE_WORDS)
        .withColumn("template", F.xxhash64("license", "words"))
        .select("template", "license", "words", F.posexplode("words").alias("at", "_"))
        .filter(F.col("at") <= F.size("words") - SHINGLE_WORDS)
        .groupBy("template", "license")
        .agg(F.collect_set(shingle("words", F.col("at"))).alias("shingles"), F.count_distinct("at").alias("length"))
    )
    return cut.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2("length"))).cast("int")).drop("length")


def find_licenses(docs: DataFrame, notices: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and licence found in it.

    ``license``, ``containment`` (share of the notice's shingles, the best of all its notices and places) and
    ``first_word`` (position of the earliest shingle in a window that matches). Null, empty and very short texts
    hold no licence. Documents without one have no row. Ids must be unique and not null.
    """
    known = stored(templates(notices), "license-templates")
    wanted = stored(known.select("span", F.explode("shingles").alias("shingle")).distinct(), "license-shingles")
    every = positions(docs, id_column, text).filter(F.col("at") <= F.size("words") - SHINGLE_WORDS)
    hits = every.select("doc", "at", shingle("words", F.col("at")).alias("shingle")).join(small(wanted), "shingle")
    last = F.floor(F.col("at") / F.col("span"))
    windows = (
        hits.withColumn("window", F.explode(F.array(last - 1, last)))
        .groupBy("doc", "span", "window")
        .agg(F.collect_set("shingle").alias("found"), F.min("at").alias("first_word"))
    )
    bands = known.select("template", "span", F.explode(min_hashes("shingles")).alias("key")).select(
        "template", "span", "key.*"
    )
    candidates = (
        windows.select("*", F.explode(min_hashes("found")).alias("key"))
        .select("doc", "span", "found", "first_word", "key.*")
        .join(small(stored(bands, "license-bands")), ["span", "band", "hash"])
        .select("doc", "template", "found", "first_word")
        .distinct()
    )
    held = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (
        candidates.join(small(known.drop("span")), "template")
        .withColumn("containment", held)
        .filter(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy(F.col("doc").alias(id_column), "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )

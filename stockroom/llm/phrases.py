"""Find given phrases in a corpus with a positional inverted index, and the documents they contaminate.

The index holds postings of the corpus: word, document and position, each with the few words around it. Only
the lists that a search reads are stored. Every phrase is looked up by its rarest words, rarity being counted
over the whole corpus: their lists are shifted by the words' places in the phrase and intersected, and what is
left is compared with the words around the posting. A word in most documents therefore costs nothing unless a
phrase has no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.words import plain_words
from stockroom.session import stored

WINDOW_WORDS = 13
ANCHORS = 2
#: A table of search terms is sent to every executor up to this many rows, each well under 100 bytes.
BROADCAST_ROWS = 500_000
CONTAMINATED_SHARE = 20  # one word in so many


def fits(df: DataFrame) -> bool:
    """Whether a stored table is small enough for every executor to hold."""
    return df.count() <= BROADCAST_ROWS


def small(df: DataFrame) -> DataFrame:
    """Ask for a broadcast of a stored table if it is small enough; the planner shuffles a larger one."""
    return F.broadcast(df) if fits(df) else df


def phrase_windows(items: DataFrame, item_id: str, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``size`` words: ``phrase`` (hash), ``words``, and the ``items`` that hold it.

    An item with fewer words is one window; one without words has none.
    """
    found = items.select(F.col(item_id).cast("string").alias("item"), plain_words(F.col(text)).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    cut = (
        found.filter(F.size("all") > 0)
        .select("item", "all", F.explode(starts).alias("at"))
        .select("item", F.slice("all", F.col("at") + 1, size).alias("words"))
    )
    return cut.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.xxhash64("words"))


def positions(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Every word of every document with its position, next to the document's array of ``words``."""
    words = docs.select(F.col(id_column).alias("doc"), plain_words(F.col(text)).alias("words"))
    return words.select("doc", "words", F.posexplode("words").alias("at", "word"))


def anchors(phrases: DataFrame, docs: DataFrame, id_column: str, text: str, count: int = ANCHORS) -> DataFrame:
    """The ``count`` rarest words of each phrase: ``phrase``, ``word``, ``offset`` and the phrase's ``length``."""
    places = F.posexplode("words").alias("offset", "word")
    terms = stored(phrases.select("phrase", F.size("words").alias("length"), places), "terms")
    vocabulary = stored(terms.select("word").distinct(), "vocabulary")
    every = positions(docs, id_column, text).select("word")
    if fits(vocabulary):
        every = every.join(F.broadcast(vocabulary), "word")
    times = every.groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    rarest = Window.partitionBy("phrase").orderBy("times", "word", "offset")
    ranked = terms.join(stored(times, "word-counts"), "word", "left").fillna(0, ["times"])
    # A phrase with a word that the corpus lacks can't occur.
    present = F.min("times").over(Window.partitionBy("phrase")) > 0
    return (
        ranked.withColumns({"rank": F.row_number().over(rarest), "present": present})
        .filter(F.col("present") & (F.col("rank") <= count))
        .select("phrase", "word", "offset", "length")
    )


def postings(docs: DataFrame, id_column: str, text: str, terms: DataFrame, slop: int | None = None) -> DataFrame:
    """Postings of the words in ``terms``: ``word``, ``doc``, ``at``, ``around`` and the position ``around`` starts at.

    ``around`` reaches as far as the longest phrase asks for at that word. Proximity searches find the other words on
    either side of it: with ``slop``, it reaches a phrase and ``slop`` words both ways.

    A small table of words goes to all documents. With a large one, only single words and their positions are shuffled
    to find the postings; the words around are then cut from each document in a second pass.
    """
    length, offset = F.col("length"), F.col("offset")
    before, after = (offset, length - offset) if slop is None else (length + slop - 1, length + slop)
    reach = stored(terms.groupBy("word").agg(F.max(before).alias("before"), F.max(after).alias("after")), "anchor-words")
    words = positions(docs, id_column, text)
    if fits(reach):
        found = words.join(F.broadcast(reach), "word")
    else:
        places = words.select("doc", "at", "word").join(reach, "word")
        by_doc = places.groupBy("doc").agg(F.collect_list(F.struct("at", "word", "before", "after")).alias("places"))
        texts = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text")).join(by_doc, "doc")
        found = texts.select("doc", plain_words(F.col("text")).alias("words"), F.inline("places"))
    first = F.greatest(F.col("at") - F.col("before"), F.lit(0))
    around = F.slice("words", first + 1, F.col("at") + F.col("after") - first)
    return found.select("word", "doc", "at", first.alias("first"), around.alias("around"))


def shifted(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of each phrase's anchors, moved to where the phrase would start."""
    return index.join(small(stored(terms, "anchors")), "word").withColumn("start", F.col("at") - F.col("offset"))


def exact_matches(index: DataFrame, terms: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where phrases occur word for word: ``doc``, ``phrase``, ``start`` and ``length``."""
    lists = shifted(index, terms)
    inside = F.slice("around", F.col("start") - F.col("first") + 1, F.col("length"))
    # The words around are compared by hash before the shuffle; the words themselves decide.
    close = lists.filter((F.col("start") >= F.col("first")) & (F.xxhash64(inside) == F.col("phrase")))
    needed = terms.groupBy("phrase").agg(F.count(F.lit(1)).alias("needed"))
    met = close.groupBy("doc", "phrase", "start", "length").agg(
        F.count_distinct("offset").alias("met"), F.first(inside).alias("found")
    )
    return (
        met.join(phrases.select("phrase", "words"), "phrase")
        .filter(F.col("found") == F.col("words"))
        .join(needed, "phrase")
        .filter("met = needed")
        .select("doc", "phrase", "start", "length")
    )


def proximity_matches(index: DataFrame, terms: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Where all words of a phrase stand, in any order, within its length plus ``slop`` words of an anchor.

    One row per document and phrase, with the first such position. The index must be built with this ``slop``.
    """
    lists = shifted(index, terms).join(phrases.select("phrase", F.array_distinct("words").alias("words")), "phrase")
    width = F.col("length") + slop

    def holds(start: Column) -> Column:
        return F.size(F.array_except("words", F.slice("around", start + 1, width))) == 0

    starts = F.sequence(F.lit(0), F.greatest(F.size("around") - width, F.lit(0)))
    near = F.get(F.filter(starts, holds), F.lit(0))
    return (
        lists.withColumn("near", near)
        .filter(F.col("near").isNotNull())
        .groupBy("doc", "phrase")
        .agg(F.min(F.col("first") + F.col("near")).alias("start"))
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row per document: how much of it repeats passages of ``items``.

    ``n_words``, ``n_hit`` (words inside any occurrence of an item's window), ``n_items`` and ``item_ids`` (the
    items such windows come from, sorted as text), and ``contaminated``: at least one word in
    CONTAMINATED_SHARE is hit. Null and empty texts have no words and are clean. Items without an id count for
    ``n_hit`` alone. Ids of documents must be unique and not null.
    """
    phrases = stored(phrase_windows(items, item_id, text), "phrases")
    terms = stored(anchors(phrases, docs, id_column, text), "phrase-anchors")
    index = stored(postings(docs, id_column, text, terms), "postings")
    matches = stored(exact_matches(index, terms, phrases), "matches")
    spans = matches.select("doc", "start", "length").distinct()
    hit = (
        spans.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
        .distinct()
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    named = (
        matches.select("doc", "phrase")
        .distinct()
        .join(phrases.select("phrase", F.explode("items").alias("item")), "phrase")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    found = hit.join(named, "doc", "left").withColumnRenamed("doc", id_column)
    counted = docs.select(id_column, F.size(plain_words(F.col(text))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        counted.join(found, id_column, "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", none)})
        .withColumns(
            {
                "n_items": F.size("item_ids").cast("long"),
                "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words")),
            }
        )
    )

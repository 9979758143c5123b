"""Quality rules: how far a text's characters and common words are from the usual for its language.

For every text, its characters are counted by class and its common words by word. Summed over the corpus, the
counts of each language form its reference. A text is kept if its histograms lie near those of some language by
Jensen-Shannon distance. Short texts say little about their distribution, so each histogram only counts from a
minimum size on. A few plain rules on length and repetition come first. In languages without a list in COMMON_WORDS
only the characters count. Texts whose language is unknown or has no reference are measured by the languages with a
list if they are written in Latin letters, as all of these are; in other scripts the plain rules alone decide.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import stored

#: The most frequent function words of languages.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all we her she there would their",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux d'un cette d'une ont ses mais comme on tout nous sa",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también me hasta hay",
}
#: Codes for texts in no, several or an unknown language.
NO_LANGUAGE = ("", "mul", "und", "zxx")
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
WORD_NUMBERS = {word.encode(): i for i, word in enumerate(WORDS)}
SYMBOLS = "#*$%&|<>"
CLASSES = 7  # lower-case and uncased letters, capitals, digits, spaces, symbols, full stops and commas, other marks
HISTOGRAMS = {"classes": CLASSES, "common": len(WORDS) + 1}
EDGES = b".,;:!?\"'()"
WHITE = " \t\n\v\f\r"

#: Fewer texts than these say too little about a language without a word list.
MIN_TEXTS_FOR_REFERENCE = 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CHARS_FOR_CLASSES = 800
MIN_WORDS_FOR_COMMON = 30
MAX_CLASS_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.3
MIN_WORDS_FOR_COMMON_ALONE = 200
MAX_WORD_DISTANCE_ALONE = 0.35

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def class_table() -> np.ndarray:
    """Class of every character of the basic plane; all beyond it count as symbols."""
    by_category = {"L": 0, "M": 0, "N": 2, "Z": 3, "S": 4, "C": 4, "P": 6}
    table = np.array([by_category[unicodedata.category(chr(c))[0]] for c in range(0x10000)], np.uint8)
    table[[c for c in range(0x10000) if unicodedata.category(chr(c)) in ("Lu", "Lt")]] = 1
    for characters, kind in ((WHITE, 3), (SYMBOLS, 4), (".,", 5)):
        table[[ord(c) for c in characters]] = kind
    return table


CLASS_TABLE = class_table()


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words in windows that occur at least twice, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    starts[order[:-1][same]] = starts[order[1:][same]] = 1
    ends = np.concatenate((np.zeros(window, np.int64), starts[:-window]))
    return int((np.cumsum(starts - ends)[: len(words)] > 0).sum())


def describe(text: str | None) -> tuple:
    """The five counts of a text, whether its letters are mostly A to Z, its characters by class and its common words."""
    text = text or ""
    words = text.encode().split()
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(WHITE):
            seen.add(line)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = np.bincount(np.where(points < 0x10000, CLASS_TABLE[np.minimum(points, 0xFFFF)], 4), minlength=CLASSES)
    a_to_z = np.count_nonzero((points | 32) - 97 < 26)  # unsigned, so smaller ones wrap around
    found = [WORD_NUMBERS.get(word.lower().strip(EDGES), len(WORDS)) for word in words]
    common = np.bincount(np.array(found, np.int64), minlength=len(WORDS) + 1)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        repeated,
        repeated_words(words),
        2 * a_to_z >= classes[0] + classes[1],
        classes,
        common,
    )


def with_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts and histograms of ``text``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                *counts, latin, classes, common = zip(*(describe(t.as_py()) for t in part["_text"]), strict=True)
                arrays = [*(pa.array(c, pa.int64()) for c in counts), pa.array(latin, pa.bool_())]
                for histogram in (classes, common):
                    flat = np.concatenate(histogram).astype(np.int32)
                    ends = np.arange(len(part) + 1, dtype=np.int32) * len(histogram[0])
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *arrays], [*keep, *COUNTS, "latin", "classes", "common"])

    source = docs.select(*keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return source.mapInArrow(rows, f"{kept}, {counts}, latin boolean, classes array<int>, common array<int>")


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``counts`` from ``reference``; empty rows are at 0."""
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, np.broadcast_to(q, p.shape))]
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(sum(apart) / 2, 0)), 0)


def language_references(usable: DataFrame, language: str) -> dict[str, dict[str, np.ndarray]]:
    """Summed histograms of the texts of each language."""
    sums = {
        name: [F.sum(F.get(name, F.lit(i))) for i in range(size)] for name, size in HISTOGRAMS.items()
    }
    known = usable.filter(~F.col(language).isin(*NO_LANGUAGE))
    found = known.groupBy(language).agg(
        F.count(F.lit(1)).alias("_texts"), *[F.array(*columns).alias(name) for name, columns in sums.items()]
    )
    enough = F.col(language).isin(*COMMON_WORDS) | (F.col("_texts") >= MIN_TEXTS_FOR_REFERENCE)
    rows = found.filter(enough).collect()
    return {r[language]: {name: np.array(r[name], np.float64) for name in HISTOGRAMS} for r in rows}


def with_distances(counted: DataFrame, references: dict[str, dict[str, np.ndarray]], language: str) -> DataFrame:
    """Add ``class_distance`` and ``word_distance`` from the nearest reference.

    That is one of a language in COMMON_WORDS or of the text's own. Both are 0 for texts whose language has no
    reference and that are not in Latin letters. Where a language has no word list, its common words are missing from
    good texts too, so there ``word_distance`` is 0 unless the characters are far from all references as well.
    """
    listed = [reference for name, reference in references.items() if name in COMMON_WORDS]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spoken, latin = np.array(batch[language].to_pylist(), object), np.asarray(batch["latin"])
            nearest = []
            for name, size in HISTOGRAMS.items():
                counts = batch[name].flatten().to_numpy().reshape(-1, size).astype(np.float64)
                found = [js_distance(counts, reference[name]) for reference in listed]
                nearest.append(np.min(found, axis=0) if found else np.zeros(len(counts)))
                for other in set(spoken) - set(COMMON_WORDS) | set(COMMON_WORDS) - set(references):
                    here = spoken == other
                    if name == "common":
                        nearest[-1][here & (~latin | (nearest[0] <= MAX_CLASS_DISTANCE))] = 0
                    elif other in references:
                        own = js_distance(counts[here], references[other][name])
                        nearest[-1][here] = np.minimum(nearest[-1][here], own)
                    else:
                        nearest[-1][here & ~latin] = 0
            names = [*batch.schema.names, "class_distance", "word_distance"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, nearest)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema)
    return counted.mapInArrow(rows, f"{schema}, class_distance double, word_distance double")


def strange() -> Column:
    """Whether a text lies too far from all references.

    Characters alone decide where there are many. In a shorter text a few phone numbers or keys shift them, so
    there the common words must be missing too; below MIN_WORDS_FOR_COMMON words neither says enough. From
    MIN_WORDS_FOR_COMMON_ALONE words on, common words alone decide too: keyword lists have ordinary characters.
    """
    characters = F.col("class_distance") > MAX_CLASS_DISTANCE
    words = (F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    no_prose = (F.col("n_words") >= MIN_WORDS_FOR_COMMON_ALONE) & (F.col("word_distance") > MAX_WORD_DISTANCE_ALONE)
    return characters & ((F.col("word_chars") >= MIN_CHARS_FOR_CLASSES) | words) | no_prose


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """One row per document: its id, the five counts, ``base_failed``, both distances and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT of them in repeated
    five-word windows. A null text counts as an empty one. Where a text's language is unknown or has no
    reference, its characters are measured by the listed languages if it is in Latin letters; in other scripts the
    plain rules alone decide. References are drawn up twice, the second time without
    the texts that were far from the first ones, so that junk has no part in what counts as usual.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    counted = stored(with_counts(docs, [id_column, language], text).withColumn("base_failed", failed), "text-counts")
    usable = counted.filter(~F.col("base_failed"))
    first = language_references(usable, language)
    references = language_references(with_distances(usable, first, language).filter(~strange()), language)
    measured = with_distances(counted, references, language).drop(language, "latin", *HISTOGRAMS)
    return measured.withColumn("kept", ~F.col("base_failed") & ~strange())

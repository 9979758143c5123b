from __future__ import annotations

import random
import re

import pytest

from stockroom.llm import licenses, phrases, quality
from stockroom.llm.license_texts import NOTICES

WORDS = "the of and to in is that for with be harbour ship sails north coast wind over water long boat".split()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(texts, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[at : at + 13]), set()).add(str(item))
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if (window := tuple(w[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[window]
        yield len(w), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_rows", [phrases.BROADCAST_ROWS, 0])
def test_benchmark_passages_are_found(spark, odd_docs, odd_texts, monkeypatch, broadcast_rows):
    monkeypatch.setattr(phrases, "BROADCAST_ROWS", broadcast_rows)
    long = " ".join(odd_texts[7].split()[5:30])
    items = [(1, long.upper()), (10, long), (2, "One!"), (3, None), (4, ""), (5, "words that no document has at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = phrases.find_contamination(odd_docs, table).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in found] == list(hits(odd_texts, items))
    assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in found)
    assert phrases.find_contamination(odd_docs, table.limit(0)).filter("n_hit > 0").count() == 0
    assert phrases.find_contamination(odd_docs.limit(0), table).count() == 0


def test_words_near_each_other_are_found(spark):
    docs = spark.createDataFrame([(1, "a red x boat y sails by"), (2, "red boat far far far far sails")], "doc_id long, text string")
    known = phrases.phrase_windows(spark.createDataFrame([(1, "boat red sails")], "item_id long, text string"), "item_id", "text")
    terms = phrases.anchors(known, docs, "doc_id", "text")
    index = phrases.postings(docs, "doc_id", "text", terms, slop=2)
    assert {(r["doc"], r["start"]) for r in phrases.proximity_matches(index, terms, known, 2).collect()} == {(1, 1)}


def test_words_are_found_in_any_order(spark):
    words = [f"word{i}" for i in range(13)]
    texts = [" ".join(["start", *reversed(words), "end"]), " ".join(words[1:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = phrases.phrase_windows(spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"), "item_id", "text")
    terms = phrases.anchors(known, docs, "doc_id", "text")
    index = phrases.postings(docs, "doc_id", "text", terms, slop=0)
    assert [(r["doc"], r["start"]) for r in phrases.proximity_matches(index, terms, known, 0).collect()] == [(0, 1)]


def test_licences_are_found_with_small_changes(spark, odd_docs, odd_texts):
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    long = next(text for name, text in NOTICES if name == "ISC")
    short = next(text for name, text in NOTICES if name == "MIT")
    # Made-up documents around real notices; one word of the long notice is changed.
    rows = [(100, f"{odd_texts[7]} {short.lower()} {odd_texts[7]}"), (101, f"code {long.replace('fee', 'cost')} end"), (102, long[:60])]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licenses.find_licenses(docs, notices).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(100, "MIT"), (101, "ISC")]
    assert next(r["first_word"] for r in found if r["doc_id"] == 100) == len(words(odd_texts[7]))


def test_quality_counts_and_verdicts(spark, odd_docs, odd_texts):
    found = {r["doc_id"]: r for r in quality.judge(odd_docs).collect()}
    assert len(found) == len(odd_texts) and quality.judge(odd_docs.limit(0)).count() == 0
    for i, text in enumerate(odd_texts[:-1]):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        repeated = {p for k, x in enumerate(windows) if windows.count(x) > 1 for p in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(quality.WHITE)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in quality.COUNTS) == want
        assert found[i]["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    random.seed(1)
    texts = [" ".join(random.choices(WORDS, k=150)) + "." for _ in range(40)]
    junk = [re.sub(r"\b(\w+)\b", r"\1###", texts[0].upper())]
    rows = [(i, t, "en") for i, t in enumerate(texts + junk)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    strange = {r["doc_id"] for r in judged.filter("class_distance > 0.15").collect()}
    assert strange == {40}


def test_long_keyword_lists_are_no_prose(spark):
    random.seed(2)
    # Made-up texts: prose with common words, and a list of words without any.
    texts = [" ".join(random.choices(WORDS, k=400)) + "." for _ in range(40)]
    texts.append(" ".join("".join(random.choices("abcdefghilmnoprstu", k=random.randint(2, 6))) for _ in range(400)) + ".")
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {40}
    assert all(r["class_distance"] < quality.MAX_CLASS_DISTANCE for r in judged)


def test_every_language_has_its_own_reference(spark):
    random.seed(4)

    def sentences(count):
        return " ".join("".join(random.choices("春夏秋冬山川草木花鳥風月", k=60)) + "。" for _ in range(count))

    # Made-up texts: English prose, Chinese characters in long sentences, one text in a rare language, and junk.
    texts = [(" ".join(random.choices(WORDS, k=300)) + ".", "en") for _ in range(40)]
    texts += [(sentences(16), "zh") for _ in range(200)] + [(sentences(16), "ja"), (sentences(16), None)]
    texts += [(" ".join(f"{i}#$%&{i * 7}" for i in range(200)), lang) for lang in ("zh", "en")]
    rows = [(i, *t) for i, t in enumerate(texts)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {242, 243}


def test_junk_goes_whatever_its_language_label(spark):
    random.seed(6)
    # Made-up texts: English prose, lines of codes and prices, and prose of a language without references.
    prose = [" ".join(random.choices(WORDS, k=200)) + "." for _ in range(40)]
    junk = " ".join(f"{i}#$%&{i * 7}" for i in range(60))
    rare = " ".join("".join(random.choices("aeiouklmnprstõäöü", k=random.randint(2, 9))) for _ in range(180)).capitalize() + "."
    cyrillic = rare.translate(str.maketrans("aeiouklmnprst", "аеиоуклмнпрст"))
    labels = (None, "und", "xx", "en")
    texts = [(t, "en") for t in prose] + [(junk, lang) for lang in labels]
    texts += [(t, lang) for t in (prose[0], rare, cyrillic) for lang in labels[:3]]
    rows = [(i, *t) for i, t in enumerate(texts)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {40, 41, 42, 43}

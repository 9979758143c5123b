"""Byte-pair encoding of texts into token ids, and back.

Words repeat, so a task encodes a word once as long as it remembers it. All new words of many texts lie side by side in one
sequence of symbols, with an index from every mergeable pair to the places where it stands. The ranks that occur are
applied in ascending order, each at all its places at once, and a merge adds the pairs it creates to the index. No word
is scanned again for its next merge, however long it is.

The tokenizer file is in the JSON format of common tokenizer libraries. Supported are byte-level vocabularies whose
texts are split by a pattern and whose tokens are joined by blanks when decoded.
"""

from __future__ import annotations

import heapq
import itertools
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct pieces between white space that a task remembers before it starts anew.
PIECES_REMEMBERED = 300_000
#: Texts converted together.
TEXTS_AT_ONCE = 1_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def lower_case(text: str) -> str:
    """Every character in lower case by itself; Python alone would look at a sigma's neighbours."""
    return text.lower() if text.isascii() else text.replace("Σ", "σ").lower()


def normalizer(step: dict):
    kind = step["type"]
    if kind == "NFC":
        return lambda text: text if text.isascii() else unicodedata.normalize("NFC", text)
    if kind == "Lowercase":
        return lower_case
    if kind == "Replace":
        pattern = regex.compile(step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"]))
        return lambda text: pattern.sub(lambda _: step["content"], text)
    raise ValueError(f"unsupported normalizer {kind}")


class WordPieces:
    """Vocabulary, merges and splitting rules of one tokenizer file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        split, to_bytes = definition["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or to_bytes["type"] != "ByteLevel" or definition["decoder"] is not None:
            raise ValueError("only byte-level BPE without a decoder is supported")
        if (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True):
            raise ValueError("only tokenizers that keep the matches of a pattern are supported")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.steps = definition["normalizer"]["normalizers"]
        self.pattern = split["pattern"]["Regex"]
        if any(c.isspace() for word in regex.findall(self.pattern, " a 1 . \n\n") for c in word):
            raise ValueError("only tokenizers that drop white space are supported")
        self.inner = np.array([vocabulary[c] for c in byte_characters()])
        self.last = np.array([vocabulary[c + suffix] for c in byte_characters()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: By rank, the two tokens of a pair and the token it becomes.
        self.merged = np.array([[vocabulary[t] for t in (a, b, a + b)] for a, b in pairs], np.int64).reshape(-1, 3)
        made = np.full(max(vocabulary.values()) + 1, -1)
        made[self.merged[:, 2]] = np.arange(len(pairs))
        if len(np.unique(self.merged[:, 2])) < len(pairs) or (made[self.merged[:, :2]].max(1, initial=-1) >= np.arange(len(pairs))).any():
            raise ValueError("every merge must make a token of its own from tokens made before")
        keys = pair_key(self.merged[:, 0], self.merged[:, 1])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.token = {i: t for t, i in {**vocabulary, **self.special}.items()}

    @classmethod
    def from_file(cls, path: str) -> WordPieces:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def splitter(self):
        """A function that splits pieces without white space into words; special tokens in them come as bytes."""
        steps, words = [normalizer(step) for step in self.steps], regex.compile(self.pattern)
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        def plain(pieces: list[str]) -> list[list[str]]:
            if not pieces:
                return []
            # No step reaches across a blank, so all pieces take them together.
            text = " ".join(pieces)
            for step in steps:
                text = step(text)
            return list(map(words.findall, text.split(" ")))

        def split(pieces: list[str]) -> list[list[str | bytes]]:
            found = plain(pieces)
            for at, piece in enumerate(pieces):
                if any(name in piece for name in self.special):
                    parts = special.split(piece)
                    found[at] = [w for i, p in enumerate(parts) for w in ([p.encode()] if i % 2 else plain([p])[0])]
            return found

        return split

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where there is no merge for it."""
        wanted = pair_key(first, second)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of every word, none of them empty, as packed by ``encode``."""
        data = [word.encode() for word in words]
        ends = np.cumsum([len(d) for d in data], dtype=np.int64)
        text = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[text]
        symbols[ends - 1] = self.last[text[ends - 1]]
        self.merge(symbols, ends)
        left = symbols >= 0
        sizes = np.concatenate(([0], np.cumsum(left)[ends - 1])) * 4
        packed = symbols[left].astype("<u4").tobytes()
        return [packed[a:b] for a, b in itertools.pairwise(sizes.tolist())]

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> None:
        """Apply all merges within the words that end at ``ends``; a symbol that joined the one before it becomes -1.

        A merge only creates pairs of a higher rank, so each rank comes up once and all its places can be done together.
        """
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = before[np.concatenate(([0], ends[:-1]))[: len(ends)]] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            edges = [*np.flatnonzero(np.diff(rank, prepend=-1)).tolist(), len(rank)]
            for found, (a, b) in zip(rank[edges[:-1]].tolist(), itertools.pairwise(edges), strict=True):
                if found in places:
                    places[found].append(at[a:b])
                else:
                    places[found] = [at[a:b]]
                    heapq.heappush(active, found)

        add(np.flatnonzero(after >= 0))
        while active:
            now = heapq.heappop(active)
            first, second, token = self.merged[now].tolist()
            at = np.unique(np.concatenate(places.pop(now)))
            at = at[(symbols[at] == first) & (after[at] >= 0)]
            at = at[symbols[after[at]] == second]
            if first == second and len(at):
                # Of overlapping pairs, every other one counts, beginning with the first.
                runs = np.flatnonzero(np.concatenate(([True], after[at[:-1]] != at[1:])))
                within = np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))
                at = at[within % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = token, -1
            after[at] = following = after[gone]
            goes_on = following >= 0
            before[following[goes_on]] = at[goes_on]
            previous = before[at]
            add(np.concatenate((previous[previous >= 0], at[goes_on])))


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << 32) | second


def between_spaces(text: str | None) -> list[str]:
    """Pieces of a text between white space. No word and no special token reaches across it."""
    if text is None:
        return []
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # separators to Python alone
        return [piece for piece in regex.split(r"\s+", text) if piece]
    return text.split()


def in_parts(batch: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``convert`` applied to some texts at a time, so that few of them are in memory as Python objects."""
    return pa.concat_arrays([convert(batch.slice(at, TEXTS_AT_ONCE)) for at in range(0, max(1, len(batch)), TEXTS_AT_ONCE)])


def encode_pieces(new: set[str], split, pieces: WordPieces) -> Iterator[tuple[str, bytes]]:
    """Each piece of text with its packed token ids."""
    new = list(new)
    parts = split(new)
    words = [word for word in set(itertools.chain.from_iterable(parts)) if isinstance(word, str)]
    ids: dict[str | bytes, bytes] = dict(zip(words, pieces.encode_words(words), strict=True))
    ids.update((name.encode(), number.to_bytes(4, "little")) for name, number in pieces.special.items())
    return zip(new, (b"".join(map(ids.__getitem__, found)) for found in parts), strict=True)


def encode(text: Column, pieces: WordPieces) -> Column:
    """Token ids of a text as unsigned 32-bit little-endian integers, one after the other.

    Null and empty texts have no tokens. Texts are encoded whole. Special tokens that occur in a text get their ids.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = pieces.splitter(), {}

        def some(texts: pa.Array) -> pa.Array:
            if len(known) > PIECES_REMEMBERED:
                known.clear()
            new = set()
            for text in texts:
                new.update(between_spaces(text.as_py()))
            new.difference_update(known)
            known.update(encode_pieces(new, split, pieces))
            return pa.array([b"".join(map(known.__getitem__, between_spaces(t.as_py()))) for t in texts], pa.binary())

        return map(lambda batch: in_parts(batch, some), batches)

    return encoded(text)


def decode(tokens: Column, pieces: WordPieces) -> Column:
    """The text of packed token ids: all tokens, special ones too, with a blank between them; unknown ids are left out."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def some(tokens: pa.Array) -> pa.Array:
            found = (map(pieces.token.get, array("I", ids.as_py() or b"")) for ids in tokens)
            return pa.array([" ".join(filter(None, names)) for names in found], pa.string())

        return map(lambda batch: in_parts(batch, some), batches)

    return decoded(tokens)

"""SentencePiece encoding and decoding of whole texts.

A model whose pieces never continue past a white-space mark splits every marked word
alike wherever it stands. So each distinct word is segmented once, its ids are kept in a
table, and texts are put together from the table by word position.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"  # stands for a space inside pieces

# Words whose ids one Python worker keeps, and words looked up at once.
TABLE_WORDS = 300_000
LOOKUP_WORDS = 200_000


class WordTable:
    """Ids of all distinct marked words met so far, back to back in one array.

    A key is the word without its first mark, which the library puts before every text it
    encodes; further marks stay, as spaces.
    """

    def __init__(self, model: SentencePieceProcessor, most: int = TABLE_WORDS):
        self.model, self.most = model, most
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.start = np.zeros(1, np.int64)

    def _add(self, words: list[str]) -> None:
        # An empty text has no ids, a mark alone has that of its piece.
        ids = [x or [self.model.piece_to_id(MARK)] for x in self.model.encode(words)]
        self.row.update(zip(words, range(len(self.row), len(self.row) + len(words))))
        ends = self.start[-1] + np.cumsum([len(x) for x in ids])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        self.start = np.concatenate([self.start, ends])

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many belong to each."""
        new = set(words).difference(self.row)
        if len(self.row) + len(new) > self.most:
            self._clear()
            new = set(words)
        if new:
            self._add(list(new))
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        sizes = self.start[rows + 1] - self.start[rows]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.start[rows] - before, sizes) + np.arange(sizes.sum())], sizes


@functools.lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    return WordTable(SentencePieceProcessor(model_proto=model))


def marked_words(text: str) -> list[str]:
    """The words of a text as keys of a WordTable: each with all spaces before it but one."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " ":
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def encode_texts(texts: list[str | None], table: WordTable) -> Iterator[np.ndarray]:
    """The ids of each text, in order."""
    words: list[str] = []
    counts: list[int] = []

    def flush() -> Iterator[np.ndarray]:
        ids, sizes = table.look_up(words)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])]
        return (ids[a:b] for a, b in zip(ends, ends[1:]))

    for text in texts:
        found = marked_words(text or "")
        words += found
        counts.append(len(found))
        if len(words) >= LOOKUP_WORDS:
            yield from flush()
            words, counts = [], []
    yield from flush()


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))


def _decoded(found: Iterable[np.ndarray], table: WordTable) -> pa.Array:
    return pa.array([table.model.decode(x.tolist()) if len(x) else "" for x in found], pa.string())


def encode(text: Column, model: bytes) -> Column:
    """Ids of a text as ``array<int>``, equal to the library's own encoding without begin and
    end ids. Null and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _id_lists(list(encode_texts(texts.to_pylist(), _table(model))))

    return ids_of(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that the library decodes from ``array<int>`` ids; null or no ids give ''.
    Nulls among the ids are skipped."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        return _decoded((x.values.drop_null().to_numpy() if x.is_valid else () for x in rows), _table(model))

    return text_of(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``struct<ids, decoded>`` as from ``encode`` and ``decode``.

    Spark would encode every text a second time for a decoding chained to it.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        found = list(encode_texts(texts.to_pylist(), _table(model)))
        return pa.StructArray.from_arrays([_id_lists(found), _decoded(found, _table(model))], ["ids", "decoded"])

    return both(text)

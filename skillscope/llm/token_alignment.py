"""Alignment of the tokens that two tokenizers cut the same text into.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model. Both cover the bytes of a text
with a space before it. Where tokens of both end at the same byte, the text is cut; between two cuts
lies a group, and every token of A in it is linked to every one of B.

Null and empty texts have no tokens, nor have texts whose bytes a tokenizer does not give back, such
as one that holds U+2581, SentencePiece's mark for a space. Repeated rows are each kept and counted.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from skillscope.llm.piece_encoding import MARK, WordTable, encode_texts
from skillscope.llm.storage import stored
from skillscope.llm.text_slices import slices
from skillscope.operators.joins import broadcast_if_small

# How a byte-level BPE of this kind splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text aligned at once, tokens of A after which a long text may go on in a lane of its
# own, and links of one group from which on equal tokens are counted before they are linked.
SLICE_BYTES = 1_500_000
LANE_TOKENS = 256
LARGE_GROUP = 10_000
# Most id pairs whose counts are sent to every executor; more are joined by shuffling.
BROADCAST_PAIRS = 1_000_000

ALIGNMENT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:array<struct<a:int,b:int,times:bigint>>>"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of every id of a vocabulary."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.sizes = np.array([len(e) for e in entries], np.int64)

    def __len__(self) -> int:
        return len(self.entries)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


class Pair:
    """Both tokenizers of an alignment, built from the contents of their files."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        letters = _byte_letters()
        model = json.loads(byte_bpe)["model"]
        vocabulary = {bytes(letters[c] for c in entry): i for entry, i in model["vocab"].items()}
        merged = [vocabulary[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level vocabulary must stand in the order of their ids")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            entries[i] = entry
        self.a = Tokens(entries)

        pieces = SentencePieceProcessor(model_proto=piece_model)
        self.table = WordTable(pieces)
        self.b = Tokens([bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                         else pieces.id_to_piece(i).replace(MARK, " ").encode() for i in range(pieces.vocab_size())])
        # Every id as it is written inside a group, then at the end of its side of the group.
        self.names = [f"{i}{behind}" for tokens, last in ((self.a, "|"), (self.b, ";")) for behind in (",", last) for i in range(len(tokens))]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text from A and from B; none where the bytes don't come back."""
        none = np.empty(0, np.int64)
        found_a, found_b = [], []
        for text, b in zip(texts, encode_texts(texts, self.table)):
            whole = (" " + text).encode()
            if text and self.b.text(b.tolist()) == whole:
                # Merging bytes loses none of them.
                found_a.append(np.array(self.encoding.encode_ordinary(" " + text), np.int64))
                found_b.append(b.astype(np.int64))
            else:
                found_a.append(none)
                found_b.append(none)
        return found_a, found_b


@functools.lru_cache(maxsize=1)
def _pair(byte_bpe: bytes, piece_model: bytes) -> Pair:
    return Pair(byte_bpe, piece_model)


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lanes begin: at every text, and in long texts at places where tokens of both end."""
    inner = np.setdiff1d(np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS), first_a)
    at = np.searchsorted(ends_b, ends_a[inner - 1])
    both = ends_b[at] == ends_a[inner - 1]
    return np.sort(np.concatenate([first_a, inner[both]])), np.sort(np.concatenate([first_b, at[both] + 1]))


def cuts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group, in order, how many tokens of A and of B end with it or before.

    ``ends_a`` and ``ends_b`` are the places where tokens end, over all texts in a row; ``first_a``
    and ``first_b`` number the first token of each text. All texts advance in step: each moves past
    the token that ends first, or past both and gives off a cut. Finished ones leave the vectors.
    """
    a, b = _lanes(ends_a, ends_b, first_a, first_b)
    stop = np.append(a[1:], len(ends_a))
    cut_a, cut_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        cut_a.append(a[both])
        cut_b.append(b[both])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(cut_a)), np.sort(np.concatenate(cut_b))


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(ids, return_counts=True)


@dataclass
class Aligned:
    """Texts of one slice: their tokens in a row, where those of a text end, and the groups."""

    a: np.ndarray
    b: np.ndarray
    until_a: np.ndarray
    until_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray

    @classmethod
    def of(cls, pair: Pair, texts: list[str]) -> Aligned:
        found_a, found_b = pair.encode(texts)
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (found_a, found_b))
        until_a, until_b = (np.cumsum([len(x) for x in found]) for found in (found_a, found_b))
        some = np.array([len(x) > 0 for x in found_a], bool)
        first_a, first_b = (np.append(0, until)[:-1][some] for until in (until_a, until_b))
        return cls(a, b, until_a, until_b, *cuts(np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b.sizes[b]), first_a, first_b))

    def __post_init__(self) -> None:
        self.size_a, self.size_b = np.diff(self.cut_a, prepend=0), np.diff(self.cut_b, prepend=0)
        self.until_group = np.searchsorted(self.cut_a, self.until_a, "right")

    def linked_ids(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked ids of each text: its number, the ids from A and B, and how often they
        are linked. ``width`` is above every id from B."""
        text = np.repeat(np.arange(len(self.until_group)), np.diff(self.until_group, prepend=0))
        links = self.size_a * self.size_b
        small = np.flatnonzero(links < LARGE_GROUP)
        group = np.repeat(small, links[small])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        of_a, of_b = np.divmod(nth, self.size_b[group])
        code = self.a[(self.cut_a - self.size_a)[group] + of_a] * width + self.b[(self.cut_b - self.size_b)[group] + of_b]
        space = len(self.a) and int(self.a.max() + 1) * width
        keys, times = _counted(text[group] * space + code)
        large = np.flatnonzero(links >= LARGE_GROUP)
        if len(large):
            more, many = [keys], [times]
            for g in large:
                (x, n), (y, m) = (_counted(ids[cut[g] - size[g]:cut[g]]) for ids, cut, size in
                                  ((self.a, self.cut_a, self.size_a), (self.b, self.cut_b, self.size_b)))
                more.append((text[g] * space + x[:, None] * width + y).ravel())
                many.append((n[:, None] * m).ravel())
            keys, place = np.unique(np.concatenate(more), return_inverse=True)
            times = np.zeros(len(keys), np.int64)
            np.add.at(times, place, np.concatenate(many))
        text, code = np.divmod(keys, max(space, 1))
        return text, *np.divmod(code, width), times

    def written(self, pair: Pair) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        row = np.empty(len(self.a) + len(self.b), np.int64)
        name_a, name_b = self.a.copy(), self.b + 2 * len(pair.a)
        name_a[self.cut_a - 1] += len(pair.a)
        name_b[self.cut_b - 1] += len(pair.b)
        row[np.arange(len(name_a)) + np.repeat(self.cut_b - self.size_b, self.size_a)] = name_a
        row[np.arange(len(name_b)) + np.repeat(self.cut_a, self.size_b)] = name_b
        ends = np.append(0, self.until_a + self.until_b)
        return ["".join(map(pair.names.__getitem__, row[i:j].tolist()))[:-1] for i, j in zip(ends, ends[1:])]


def _table(texts: list[str], pair: Pair) -> pa.StructArray:
    found = Aligned.of(pair, texts)
    of_text, a, b, times = found.linked_ids(len(pair.b))
    links = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int64())], ["a", "b", "times"])
    ends = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
    sizes = [np.diff(until, prepend=0) for until in (found.until_a, found.until_b, found.until_group)]
    return pa.StructArray.from_arrays(
        [*map(pa.array, sizes), pa.array(found.written(pair), pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)],
        ["n_a", "n_b", "n_groups", "groups", "links"])


def alignment(text: Column, byte_bpe: bytes, piece_model: bytes) -> Column:
    """How both tokenizers cut a text: the numbers of tokens and groups, the groups written as
    ``a1,a2|b1;a3|b2,b3``, and for each linked pair of ids how often it is linked."""

    @F.arrow_udf(ALIGNMENT)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _pair(byte_bpe, piece_model)
        for texts in batches:
            for part in slices(texts, SLICE_BYTES):
                yield _table([t or "" for t in part.to_pylist()], pair)

    return aligned(text)


def link_counts(rows: DataFrame) -> DataFrame:
    """For every linked pair of ids (a, b) the number ``count`` of rows that hold it, and whether
    it is the ``best`` of its id from A: no other pair of that id has a higher count."""
    counts = rows.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("count"))
    counts = stored(counts, "link_counts")
    highest = counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("highest"))
    return counts.join(highest, F.col("a") == F.col("of")).select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_scores(rows: DataFrame) -> DataFrame:
    """``rows``, which hold the ``links`` of an alignment, with three sums over these links in
    place of them: ``n_links``, how many there are, ``n_best``, how many join an id from A to its
    best from B, and ``count_sum``, how many rows hold the pair of each.

    A column of ``rows`` must not have one of these names.
    """
    kept = stored(rows.select(F.struct(*[c for c in rows.columns if c != "links"]).alias("row"), "links",
                              F.monotonically_increasing_id().alias("number")), "aligned")
    counts, _ = broadcast_if_small(stored(link_counts(kept), "link_scores"), BROADCAST_PAIRS)
    links = kept.select("number", F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy("number").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return kept.join(sums, "number", "left").select("row.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])

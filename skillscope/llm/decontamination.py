"""Benchmark items found in training texts by a suffix automaton, and removed from them.

A generalised suffix automaton holds every run of words of all items. Training words are streamed
through it while it tracks how long a run of some item they match. Wherever the match covers a
window of an item (``window`` words in a row, or the whole of a shorter item), the words are hit.

Words are runs of digits, ASCII letters of either case and all characters beyond ASCII. Null texts
have none, items without words are never found. Items may repeat: each id counts once. A null id is
given as an empty text.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, functions as F

from skillscope.llm.storage import stored
from skillscope.llm.text_slices import slices

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Words of items that one automaton holds, and words of one part of a long item. More items take
# more automata, and each is sent to the executors by itself.
BLOCK_WORDS = 200_000
PART_WORDS = 50_000
# Bytes of text looked through at once.
SLICE_BYTES = 4_000_000

FOUND = "struct<n_words:bigint,spans:array<struct<from_word:bigint,to_word:bigint,start:bigint,end:bigint>>,items:array<string>>"


@dataclass
class State:
    """A set of word runs that always end together; ``length`` is that of the longest."""

    length: int
    link: int
    after: dict[int, int] = field(default_factory=dict)


class Automaton:
    """A generalised suffix automaton of items, given as (id, words)."""

    def __init__(self, items: tuple[tuple[str, tuple[str, ...]], ...], window: int):
        self.words = pa.array(sorted({w for _, words in items for w in words}), pa.string())
        number = {w: i for i, w in enumerate(self.words.to_pylist())}
        coded = [(name, [number[w] for w in words]) for name, words in items if words]
        self.states = [State(0, -1)]
        for _, run in coded:
            last = 0
            for word in run:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(run) for _, run in coded)])
        self.pairs = np.unique([a * len(number) + b for _, run in coded for a, b in zip(run, run[1:])] or [-1])
        # Ids of the items with a window in a state, by the window's length.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, run in coded:
            size = min(window, len(run))
            for end, state, length in self.walk(run):
                if length >= size:
                    self.windows.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(name)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the run that ends in state ``last``; returns the state of the new run."""
        states = self.states
        there = states[last].after.get(word)
        if there is not None:
            return there if states[there].length == states[last].length + 1 else self._split(last, word, there)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        while last >= 0 and word not in states[last].after:
            states[last].after[word] = new
            last = states[last].link
        if last >= 0:
            there = states[last].after[word]
            states[new].link = there if states[there].length == states[last].length + 1 else self._split(last, word, there)
        return new

    def _split(self, last: int, word: int, there: int) -> int:
        """Part the runs of state ``there`` that are no longer than those of ``last`` with ``word``."""
        states = self.states
        short = len(states)
        states.append(State(states[last].length + 1, states[there].link, dict(states[there].after)))
        states[there].link = short
        while last >= 0 and states[last].after.get(word) == there:
            states[last].after[word] = short
            last = states[last].link
        return short

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while self.states[self.states[state].link].length >= size:
            state = self.states[state].link
        return state

    def walk(self, run: list[int]):
        """For each place in ``run``, the state and length of the longest match that ends there."""
        states, state, length = self.states, 0, 0
        for place, word in enumerate(run):
            while state and word not in states[state].after:
                state = states[state].link
                length = states[state].length
            if word in states[state].after:
                state, length = states[state].after[word], length + 1
            yield place, state, length

    def hits(self, run: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """The hit stretches of ``run``, from a place to the one behind the end, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for place, state, length in self.walk(run):
            longest = 0
            while state > 0:
                for size, names in self.windows.get(state, {}).items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= names
                state = self.states[state].link
            if longest:
                spans.append((place + 1 - longest, place + 1))
        return joined(spans), items


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, tuple[str, ...]], ...], window: int) -> Automaton:
    return Automaton(items, window)


def _in_text(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words with the characters that they take in a text."""
    places = [m.span() for m in _WORD.finditer(text)] if spans else []
    return [{"from_word": a, "to_word": b, "start": places[a][0], "end": places[b - 1][1]} for a, b in spans]


def scan(texts: pa.Array, automaton: Automaton) -> pa.StructArray:
    """``FOUND`` for each text.

    Two words in a row that no item has in a row end every match. So only stretches without such a
    pair, and with the words of the shortest window at least, go through the automaton.
    """
    texts = texts.fill_null("")
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, of_text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ids = pc.fill_null(pc.index_in(words, automaton.words), -1).to_numpy().astype(np.int64)[real]
    of_text = of_text[real]
    until = np.searchsorted(of_text, np.arange(len(texts) + 1))
    goes_on = np.zeros(len(ids) + 1, bool)
    goes_on[1:-1] = (of_text[1:] == of_text[:-1]) & (ids[1:] >= 0) & (ids[:-1] >= 0)
    near = np.flatnonzero(goes_on)
    goes_on[near] = np.isin(ids[near - 1] * len(automaton.words) + ids[near], automaton.pairs)
    starts = np.flatnonzero(~goes_on)
    known = (np.diff(starts) >= automaton.shortest) & (ids[starts[:-1]] >= 0)

    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for start, end in zip(starts[:-1][known].tolist(), starts[1:][known].tolist()):
        hit, names = automaton.hits(ids[start:end].tolist())
        if hit:
            text = int(of_text[start])
            before = start - int(until[text])
            spans.setdefault(text, []).extend((a + before, b + before) for a, b in hit)
            items.setdefault(text, set()).update(names)
    rows = [{"n_words": n, "spans": _in_text(texts[i].as_py(), joined(spans[i])) if i in spans else [], "items": sorted(items.get(i, ()))}
            for i, n in enumerate(np.diff(until).tolist())]
    return pa.array(rows, _arrow_type())


def _arrow_type() -> pa.DataType:
    span = pa.struct([(name, pa.int64()) for name in ("from_word", "to_word", "start", "end")])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])


def _found(text: Column, items: tuple[tuple[str, tuple[str, ...]], ...], window: int) -> Column:
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(part, _automaton(items, window)) for part in slices(texts, SLICE_BYTES)])

    return found(text)


def item_blocks(items: DataFrame, window: int, block_words: int, part_words: int) -> list[tuple[tuple[str, tuple[str, ...]], ...]]:
    """The items (item_id, text) as words, in blocks of about ``block_words``.

    A long item comes in parts that share ``window`` - 1 words, so that no window is lost.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.filter(F.split(F.translate("text", upper, lower), BETWEEN_WORDS), lambda w: w != "")
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).where(F.size("words") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)), F.lit(part_words))
    parts = stored(rows.select("item", "words", F.explode(first).alias("first"))
                   .select("item", F.slice("words", F.col("first"), part_words + window - 1).alias("words")), "benchmark_words")
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // block_words)
    of_block = F.pmod(F.xxhash64("item", "words"), F.lit(max(blocks, 1)))
    return [tuple((r.item, tuple(r.words)) for r in parts.where(of_block == n).collect()) for n in range(blocks)] or [()]


def with_test_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
                    part_words: int = PART_WORDS) -> DataFrame:
    """Every row of ``docs`` as ``document``, with what was found in its ``text``: ``n_words``, the
    hit ``spans`` in words and characters, and the ids of the ``items``, sorted as strings."""
    blocks = item_blocks(items, window, block_words, part_words)
    if len(blocks) == 1:
        return docs.select(F.struct("*").alias("document"), _found(F.col("text"), blocks[0], window).alias("found")).select("document", "found.*")
    # Every block reads the texts anew; what they find of a row comes together under its number.
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("number")), "numbered_documents")
    passes = [stored(rows.select("number", _found(F.col("document.text"), block, window).alias("found")).select("number", "found.*"), "test_spans")
              for block in blocks]
    united = functools.reduce(DataFrame.union, passes).groupBy("number").agg(
        F.max("n_words").alias("n_words"), _joined(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.join(united, "number").drop("number")


def _joined(spans: Column) -> Column:
    """Spans from several automata, with those that touch or overlap made one."""
    def add(out: Column, span: Column) -> Column:
        last = F.element_at(out, -1)
        longer = F.struct(last["from_word"].alias("from_word"), F.greatest(last["to_word"], span["to_word"]).alias("to_word"),
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        meets = (F.size(out) > 0) & (span["from_word"] <= F.try_element_at(out, F.lit(-1))["to_word"])
        return F.when(meets, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(longer))).otherwise(F.concat(out, F.array(span)))

    kind = "array<struct<from_word:bigint,to_word:bigint,start:bigint,end:bigint>>"
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def without_test_text(docs: DataFrame, items: DataFrame, least_words: int = WINDOW, most_coverage: float = 0.5, **settings) -> DataFrame:
    """``docs`` without benchmark text: hit spans of ``least_words`` words and more are cut out of
    ``text``, and a document goes where hits cover more than ``most_coverage`` of its words."""
    rows = with_test_spans(docs, items, **settings)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["from_word"])
    long = F.filter("spans", lambda s: s["to_word"] - s["from_word"] >= least_words)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(long, lambda s: s["end"]))
    ends = F.concat(F.transform(long, lambda s: s["start"]), F.array(F.char_length("document.text").cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("document.text"), (a + 1).cast("int"), (b - a).cast("int")))
    text = F.when(F.size(long) > 0, F.array_join(kept, "")).otherwise(F.col("document.text"))
    rows = rows.where(hit <= F.col("n_words") * most_coverage)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])

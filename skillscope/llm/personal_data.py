"""Personal data in texts: plain formats, and a semi-Markov conditional random field for the rest.

Plain formats miss numbers that run into each other, such as a phone number followed by a
card number. The random field looks at stretches of digit groups, scores every run of groups
as a whole for each kind, and picks boundaries and kinds together.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile("[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A digit run that fails fails from each of its digits, so only its start is tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A stretch of digit groups, and the most groups one number may have. Signs without a digit
# behind them are passed once, not again from each of them.
STRETCH = re.compile(r"(?<![+(])[+(]*+[0-9][0-9 ().+-]*")
GROUP = re.compile("[0-9]+")
MAX_GROUPS = 8
LEAST_DIGITS = 7

# What a segment of a stretch can be; the first covers a single group that is nothing.
LABELS = ("other", "ip", "card", "phone")


def digits(text: str) -> str:
    return "".join(GROUP.findall(text))


def luhn(number: str) -> bool:
    """The check digit rule of payment cards."""
    twice = [2 * int(d) for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the plain formats, leftmost first and without overlap within a kind."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(is_octet, m[0].split(".")))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def segment_features(text: str, groups: list[tuple[int, int]], i: int, j: int) -> list[float]:
    """What groups i to j look like as one number."""
    parts = [text[a:b] for a, b in groups[i:j]]
    between = [text[a:b] for (_, a), (b, _) in zip(groups[i:j], groups[i + 1:j])]
    start, number = groups[i][0], "".join(parts)
    n = len(number)
    before = text[max(0, start - 2):start]
    return [1.0, n < 7, 7 <= n < 10, 10 <= n <= 12, n == 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and luhn(number),
            len(parts) == 4 and set(between) == {"."} and all(map(is_octet, parts)), "+" in before, any("+" in b for b in between),
            before.endswith("(") or any("(" in b for b in between), len(parts) == 1, len(parts) > 4,
            any("." in b for b in between), len(set(between)) <= 1, max(map(len, between), default=0) > 2, max(map(len, parts)) > 5]


def segments(text: str, groups: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    spans = [(i, j) for j in range(1, len(groups) + 1) for i in range(max(0, j - MAX_GROUPS), j)]
    return spans, np.array([segment_features(text, groups, i, j) for i, j in spans], float)


def _scores(spans: list[tuple[int, int]], features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = features @ weights.T
    scores[[j - i > 1 for i, j in spans], 0] = -np.inf
    return scores


def best_segments(text: str, groups: list[tuple[int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The likeliest way to cut the groups into labelled segments (i, j, label)."""
    spans, features = segments(text, groups)
    scores = _scores(spans, features, weights)
    labels, tops = scores.argmax(1).tolist(), scores.max(1).tolist()
    best: list[tuple[float, tuple[int, int, int] | None]] = [(0.0, None)] + [(-np.inf, None)] * len(groups)
    for (i, j), label, top in zip(spans, labels, tops):
        if best[i][0] + top > best[j][0]:
            best[j] = (best[i][0] + top, (i, j, label))
    out, at = [], len(groups)
    while at:
        out.append(best[at][1])
        at = out[-1][0]
    return out[::-1]


def expected_features(spans: list[tuple[int, int]], features: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Features per label, averaged over all ways to cut ``n`` groups by their probability."""
    scores = _scores(spans, features, weights)
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0
    for (i, j), s in zip(spans, total):
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
    for (i, j), s in sorted(zip(spans, total), key=lambda x: -x[0][0]):
        back[i] = np.logaddexp(back[i], back[j] + s)
    ends = np.array(spans)
    chance = np.exp(scores + (ahead[ends[:, 0]] + back[ends[:, 1]] - ahead[n])[:, None])
    return chance.T @ features


def made_up_numbers(rng: random.Random) -> tuple[str, list[tuple[int, int, int]]]:
    """A line of one to three invented numbers, and its segments: the examples to learn from."""
    pick = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card() -> str:
        body = pick(rng.choice((13, 14, 15, 15, 15, 18)))
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice((number, number, " ".join(GROUP.findall(re.sub("(.{4})", r"\1 ", number)))))

    makers = {
        1: lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        2: card,
        3: lambda: rng.choice(("+{} ({}) {}-{}", "+{} {} {} {}", "+{}-{}-{}-{}", "+{}.{}.{}.{}", "({1}) {2}-{3}")).format(
            pick(rng.choice((1, 2))), pick(3), pick(3), pick(4)),
        0: lambda: rng.choice((pick(rng.randint(1, 6)), pick(rng.randint(7, 30)), f"{pick(1)}.{pick(2)}",
                               f"20{pick(2)}-{pick(2)}-{pick(2)}", f"{pick(3)} {pick(3)}")),
    }
    text, gold, at = "", [], 0
    for _ in range(rng.randint(1, 3)):
        label = rng.choice((0, 0, 1, 2, 2, 3, 3))
        number = makers[label]()
        n = len(GROUP.findall(number))
        gold += [(at, at + n, label)] if label else [(at + k, at + k + 1, 0) for k in range(n)]
        at += n
        text += (" " if text else "") + number
    return text, gold


@functools.lru_cache(maxsize=1)
def trained_weights(examples: int = 500, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Weights (labels x features) that make the examples' true segments likeliest."""
    rng, data = random.Random(seed), []
    for _ in range(examples):
        text, gold = made_up_numbers(rng)
        groups = [m.span() for m in GROUP.finditer(text)]
        spans, features = segments(text, groups)
        row, truth = {s: k for k, s in enumerate(spans)}, np.zeros((len(LABELS), features.shape[1]))
        for i, j, label in gold:
            truth[label] += features[row[i, j]]
        data.append((spans, features, len(groups), truth))
    weights = np.zeros_like(data[0][3])
    speed = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for spans, features, n, truth in data:
            slope = truth - expected_features(spans, features, n, weights) - 1e-3 * weights
            speed += slope**2
            weights += 0.5 * slope / np.sqrt(speed)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The plain spans, and those that the random field adds where no plain span lies."""
    plain, added = plain_spans(text), []
    if DIGIT.search(text):
        taken, k, covered = plain, 0, 0  # sorted by start
        for stretch in STRETCH.finditer(text):
            free: list[tuple[int, int]] = []
            runs = [free]
            for m in GROUP.finditer(stretch[0]):
                a, b = m.start() + stretch.start(), m.end() + stretch.start()
                while k < len(taken) and taken[k][0] < b:
                    covered, k = max(covered, taken[k][2]), k + 1
                if covered > a:
                    free = []
                    runs.append(free)
                else:
                    free.append((a, b))
            for groups in runs:
                if sum(b - a for a, b in groups) >= LEAST_DIGITS:
                    for i, j, label in best_segments(text, groups, weights):
                        if label:
                            start, end = groups[i][0], groups[j - 1][1]
                            while start and text[start - 1] in "+(" and start > stretch.start():
                                start -= 1
                            added.append((start, label, end))
    return plain, added


def find(text: Column, weights: np.ndarray) -> Column:
    """Personal data in a whole text: ``array<struct<start, end, kind, plain>>`` by start, then kind.

    Offsets count code points, the end exclusive; ``plain`` marks the spans of plain formats.
    Null and empty texts have none.
    """
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("plain", pa.bool_())])

    @F.arrow_udf("array<struct<start:int,end:int,kind:string,plain:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            plain, added = all_spans(t.as_py() or "", weights)
            both = sorted([(a, k, b, True) for a, k, b in plain] + [(a, k, b, False) for a, k, b in added])
            out.append([{"start": a, "end": b, "kind": KINDS[k], "plain": p} for a, k, b, p in both])
        return pa.array(out, pa.list_(kind))

    return spans(text)

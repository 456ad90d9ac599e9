"""Plain formats against regular expressions, and numbers that run together. All personal data is made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from skillscope.llm import personal_data as pd


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and pd.luhn(digits(m[0]))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(out)


def test_plain_formats():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b.c", "1", "25", "256", "4242 4242 4242 4242", "4242424242424242", "+1", " ", "-", "(", ")", "é", "_", "\n", "0001", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 20)))
        assert pd.plain_spans(text) == plain(text), repr(text)


def test_luhn():
    assert pd.luhn("4242424242424242") and not pd.luhn("4242424242424241")


def test_random_field_cuts_numbers_apart():
    weights = pd.trained_weights()
    rng, right, total = random.Random(99), 0, 0
    for _ in range(500):
        text, gold = pd.made_up_numbers(rng)
        groups = [m.span() for m in pd.GROUP.finditer(text)]
        found = {s for s in pd.best_segments(text, groups, weights) if s[2]}
        want = {s for s in gold if s[2]}
        right, total = right + len(found & want), total + len(found | want)
    assert right > 0.85 * total


def test_adds_what_plain_formats_miss_and_keeps_them(spark):
    text = "é +1 (017) 555-7713 4242424242424242 and 4242424242424242 4000056655665556, me@mail.example.com 2024-05-31"
    rows = spark.createDataFrame([(text, "x"), (None, "x"), ("", "x"), ("12 " * 5000, "x"), ("7" * 30_000, "x")], "text string, spans string")
    got = [r[0] for r in rows.select(pd.find(F.col("text"), pd.trained_weights())).collect()]
    spans = [(s.kind, text[s.start:s.end], s.plain) for s in got[0]]
    assert spans == [("phone", "+1 (017) 555-7713", False), ("card", "4242424242424242", False), ("card", "4242424242424242", False),
                     ("card", "4000056655665556", False), ("email", "me@mail.example.com", True)]
    assert got[1] == got[2] == []
    assert rows.limit(0).select(pd.find(F.col("text"), pd.trained_weights())).collect() == []


def test_long_runs_of_signs_are_passed_once():
    began = time.monotonic()
    assert pd.all_spans("+" * 200_000 + "x" + "(" * 200_000 + "1", pd.trained_weights()) == ([], [])
    assert time.monotonic() - began < 20


def test_best_segments_equal_trying_every_cut():
    weights, rng = pd.trained_weights(), random.Random(5)
    for _ in range(60):
        text = pd.made_up_numbers(rng)[0]
        groups = [m.span() for m in pd.GROUP.finditer(text)][:7]
        spans, features = pd.segments(text, groups)
        score = {(*s, k): v for s, row in zip(spans, features @ weights.T) for k, v in enumerate(row) if k or s[1] - s[0] == 1}

        def best(at):
            return max((score[at, j, k] + best(j) for j in range(at + 1, len(groups) + 1) for k in range(len(pd.LABELS)) if (at, j, k) in score),
                       default=0.0)

        assert abs(sum(score[s] for s in pd.best_segments(text, groups, weights)) - best(0)) < 1e-6

"""Secrets in texts: known formats, and strings that look random.

Two Markov models of successive characters, one of random strings and one of ordinary
identifiers and words, are compared: a token is a secret when the first explains it better.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from skillscope.llm.text_spans import bound, places, replaced, running

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"

# Strings that the models learn from and judge.
TOKEN = r"[A-Za-z0-9+/_=-]{12,}"
CODES = 128
SMOOTHING = 20.0
# Log-likelihood ratio from which a token counts as random.
EVIDENCE = 10.0
MASK = "[SECRET]"


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratio, random to ordinary, of each pair of character codes."""
    ratios: str  # comma-joined, by first code * CODES + second code

    def evidence(self, token: Column) -> Column:
        ratios = F.split(F.lit(self.ratios), ",").cast("array<double>")
        return F.aggregate(pair_codes(token), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def pair_codes(token: Column) -> Column:
    """Successive characters of an ASCII token as one number each."""
    codes = lambda t: F.transform(F.filter(F.split(t, ""), lambda c: c != ""), F.ascii)
    pairs = F.zip_with(codes(token), codes(F.substring(token, 2, 2**31 - 1)), lambda a, b: a * CODES + b)
    return F.filter(pairs, lambda p: p.isNotNull())


def fit(samples: DataFrame) -> CharacterModel:
    """Fit on tokens labelled as random or not (columns ``token``, ``is_random``).

    Nulls are left out. Without any random samples, their model is that of evenly drawn
    letters and digits, which the smoothing adds.
    """
    pairs = samples.where("token is not null and is_random is not null").select("is_random", F.explode(pair_codes(F.col("token"))).alias("pair"))
    counts = {True: {}, False: {}}
    for r in pairs.groupBy("is_random", "pair").count().collect():  # at most one row a label and pair of characters
        counts[r.is_random][r.pair] = r["count"]
    signs = [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]
    ratios = [0.0] * CODES**2
    after = {k: {b: 1 + sum(counts[k].get(a * CODES + b, 0) for a in signs) for b in signs} for k in counts}
    for a in signs:
        for b in signs:
            chance = {}
            for k in counts:  # few pairs seen after a character lean on how common the second one is
                seen = sum(counts[k].get(a * CODES + x, 0) for x in signs)
                chance[k] = (counts[k].get(a * CODES + b, 0) + SMOOTHING * after[k][b] / sum(after[k].values())) / (seen + SMOOTHING)
            ratios[a * CODES + b] = math.log(chance[True] / chance[False])
    return CharacterModel(",".join(f"{r:.6g}" for r in ratios))


def known_spans(text: Column) -> Column:
    """Matches of the known formats, by start, then kind."""
    def of(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind"))).cast(SPANS)

    assigned = F.filter(places(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= 6)
    return F.array_sort(F.concat(of("assign", assigned), of("access", places(text, ACCESS)), of("hex", places(text, HEX))))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples from all texts: what stands in a known format is random, every other long token is not."""
    text = F.coalesce("text", F.lit(""))
    secret = F.concat(F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 12),
                      F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    both = docs.select(F.array_distinct(secret).alias("secret"), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("tokens"))
    samples = F.concat(F.transform("secret", lambda t: F.struct(t.alias("token"), F.lit(True).alias("is_random"))),
                       F.transform(F.array_except("tokens", "secret"), lambda t: F.struct(t.alias("token"), F.lit(False).alias("is_random"))))
    return both.select(F.explode(samples).alias("s")).select("s.*")


def free_tokens(known: Column, tokens: Column) -> Column:
    """The tokens (start, end, value) that touch none of the known spans."""
    kind = "array<struct<start:int,is_token:boolean,end:int,value:string>>"
    marked = F.array_sort(F.concat(
        F.transform(known, lambda k: F.struct(k["start"], F.lit(False), k["end"], F.lit(None).cast("string"))).cast(kind),
        F.transform(tokens, lambda t: F.struct(t["start"], F.lit(True), t["end"], t["value"])).cast(kind)))

    def untouched(all_spans: Column) -> Column:
        covered = running(all_spans, 0, lambda at, s: F.when(s["is_token"], at).otherwise(F.greatest(at, s["end"])))
        following = F.reverse(running(F.reverse(all_spans), 2**31 - 1, lambda at, s: F.when(s["is_token"], at).otherwise(s["start"])))
        spans = F.arrays_zip(all_spans.alias("span"), covered.alias("covered"), following.alias("following"))
        free = F.filter(spans, lambda s: s["span"]["is_token"] & (s["covered"] <= s["span"]["start"]) & (s["following"] >= s["span"]["end"]))
        return F.transform(free, lambda s: s["span"])

    return F.when(F.size(known) == 0, tokens.cast("array<struct<start:int,end:int,value:string>>")).otherwise(
        F.transform(bound(marked, untouched), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))))


def with_secrets(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``known_secrets`` and ``secrets`` to ``docs``: spans by start, then kind.

    A span is (start, rank, end, kind): offsets in code points, the end exclusive, and the kind's
    place in ``KINDS``. ``secrets`` adds tokens that look random and touch no known format. Null
    and empty texts have no spans. Input columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("known_secrets", "secrets")

    def with_random(known: Column) -> Column:
        random = F.filter(free_tokens(known, places(text, TOKEN)), lambda t: model.evidence(t["value"]) >= EVIDENCE)
        added = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("rank"),
                                                       t["end"].alias("end"), F.lit("random").alias("kind"))).cast(SPANS)
        return F.struct(known.alias("known_secrets"), F.array_sort(F.concat(known, added)).alias("secrets"))

    # Exploding keeps Spark from working the spans out again for each column.
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns], F.inline(F.array(bound(known_spans(text), with_random))))


def masked(text: Column, secrets: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``MASK``. Null stays null."""
    return replaced(text, secrets, MASK)

"""Licence notices in texts, found through a positional index of rare words.

Each notice is indexed under its words that are rarest in the corpus. Where two of a file's
words put a notice at the same place, the notice's key phrase must stand at its place too, so
only notices whose key phrase has all its words in the file are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, key phrase and wording of common licence notices.
NOTICES = (
    ("apache-2.0", "apache license version 2", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge to any person", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "use copy modify and or distribute", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2.0", "general public license version 2", "this work is licensed under the gnu general public license version 2"),
    ("gpl-3.0", "general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc0", "creative commons zero", "dedicated to the public domain under creative commons zero"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
)

VOCABULARY = sorted({w for _, _, notice in NOTICES for w in notice.split()} | {w for p in PHRASES for w in p.split()})

# Words under which a notice is indexed.
POSTED_WORDS = 4


def text_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _strings(words) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def rarity_order(docs: DataFrame) -> list[str]:
    """The licence words by the number of documents that hold them, rarest first."""
    held = docs.select(F.explode(F.array_intersect(_strings(VOCABULARY), text_words(F.col("text")))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}  # one row a licence word at most
    return sorted(VOCABULARY, key=lambda w: (counts.get(w, 0), w))


def _stands_at(words: Column, start: Column, phrase: str) -> Column:
    parts = phrase.split()
    here = F.get(words, start) == parts[0]
    for k, part in enumerate(parts[1:], 1):
        here = here & (F.get(words, start + k) == part)
    return F.coalesce(here, F.lit(False))


def scanned(docs: DataFrame, by_rarity: list[str]) -> DataFrame:
    """Add to ``docs`` its licence findings, one row for each input row.

    ``n_words``; ``phrase_places``, an array of (start, label) of every phrase of ``PHRASES``, by
    start, in words from 0; ``notice_places``, (label, start, likeness) of every notice found,
    likeness being the share of its words in place. Null and empty texts have no words. Input
    columns of these names are replaced.
    """
    rank = {w: i for i, w in enumerate(by_rarity)}
    postings = []  # word, number of the notice, place of the word in it
    posted = []  # key phrase and posted words of each notice
    for n, (_, phrase, notice) in enumerate(NOTICES):
        words = notice.split()
        posted.append((phrase, sorted(set(words), key=rank.__getitem__)[:POSTED_WORDS]))
        for w in posted[-1][1]:
            postings += [(w, n, at) for at, x in enumerate(words) if x == w]
    index = F.from_json(F.lit("[" + ",".join(f'{{"word":"{w}","notice":{n},"at":{at}}}' for w, n, at in postings) + "]"),
                        "array<struct<word:string,notice:int,at:int>>")

    rows = docs.drop("n_words", "phrase_places", "notice_places", "_words", "_held", "_looked_up", "_starts")
    own = rows.columns
    rows = rows.select("*", F.explode(F.array(text_words(F.col("text")))).alias("_words"))
    rows = rows.select("*", F.explode(F.array(F.array_intersect(_strings(by_rarity), "_words"))).alias("_held"))

    def holds(phrase: str) -> Column:
        return F.size(F.array_except(_strings(phrase.split()), "_held")) == 0

    def phrase_starts(phrase: str, label: str) -> Column:
        numbers = F.sequence(F.lit(0), F.size("_words") - 1)
        found = F.transform(F.filter(numbers, lambda i: _stands_at(F.col("_words"), i, phrase)),
                            lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
        return F.when(holds(phrase), found).otherwise(F.array().cast("array<struct<start:int,label:string>>"))

    possible = F.flatten(F.array(*(F.when(holds(phrase), _strings(words)).otherwise(F.array().cast("array<string>")) for phrase, words in posted)))
    rows = rows.select("*", F.explode(F.array(F.array_intersect("_held", possible))).alias("_looked_up"))
    hits = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("i"))),
                    lambda x: F.array_contains("_looked_up", x["word"]))
    starts = F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(index, lambda p: p["word"] == h["word"]), lambda p: F.struct(p["notice"].alias("notice"), (h["i"] - p["at"]).alias("start")))))
    nothing = F.array().cast("array<struct<notice:int,start:int>>")
    rows = rows.select("*", F.explode(F.array(F.when(F.size("_looked_up") > 1, F.array_sort(starts)).otherwise(nothing))).alias("_starts"))
    # In order, a start that two words agree on comes twice in a row.
    agreed = F.array_distinct(F.filter(F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))), lambda a, b: F.when(a == b, a)),
                                       lambda x: x.isNotNull()))

    def found(x: Column) -> Column:
        near = F.lit(None).cast("double")
        name = F.lit(None).cast("string")
        for n, (of, phrase, notice) in reversed(list(enumerate(NOTICES))):
            words = notice.split()
            at = next(k for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
            share = sum((F.coalesce(F.get(F.col("_words"), x["start"] + k) == w, F.lit(False)).cast("int") for k, w in enumerate(words)), F.lit(0)) / len(words)
            here = (x["notice"] == n) & _stands_at(F.col("_words"), x["start"] + at, phrase)
            near, name = F.when(here, share).otherwise(near), F.when(here, F.lit(of)).otherwise(name)
        return F.struct(name.alias("label"), x["start"].alias("start"), near.alias("likeness"))

    notices = F.filter(F.transform(agreed, found), lambda x: x["label"].isNotNull())
    return rows.select(*own, F.size("_words").cast("long").alias("n_words"), F.array_sort(F.concat(*(phrase_starts(*p) for p in PHRASES.items()))).alias("phrase_places"),
                       notices.alias("notice_places"))

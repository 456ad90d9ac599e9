"""Licence findings against a word-by-word search."""

import re

from skillscope.llm import license_scan as scan

SCHEMA = "doc_id long, text string, n_words string, _words string"


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), sorted((i, label) for phrase, label in scan.PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_and_notices(spark, data_dir):
    texts = [None, "", " .,", "MIT License", "MIT", "license mit", "cc-by cc by CC BY-NC 4.0", "é" * 3 + " Apache\nLicense" * 500,
             "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "apache and license",
             "Licensed under the Apache License, Version 2.0.", "the gnu general public license " * 3,
             "x y Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in scan.scanned(docs, scan.rarity_order(docs)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert (rows[i].n_words, [tuple(x) for x in rows[i].phrase_places]) == plain(t), t
    labels = lambda i: [(n.label, n.start, n.likeness) for n in rows[i].notice_places]
    assert labels(8) == [("cc-by-nc", 0, 1.0)] and labels(9) == [("mit", 0, 1.0)] and labels(11) == [("apache-2.0", 0, 1.0)]
    assert labels(13) == [("mit", 2, 1.0)] and labels(10) == [] and labels(0) == []


def test_every_notice_of_a_bundle_is_found(spark, data_dir):
    corpus = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    text, places = "third party notices", []
    for label, _, notice in scan.NOTICES:
        places.append((label, len(text.split()), 1.0))
        text += f" {notice}"
    docs = spark.createDataFrame([(1, text, "x", "y")], SCHEMA)
    for order in (scan.rarity_order(corpus), scan.rarity_order(docs)):
        assert sorted(map(tuple, scan.scanned(docs, order).first().notice_places)) == sorted(places)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert scan.scanned(docs, scan.rarity_order(docs)).collect() == []

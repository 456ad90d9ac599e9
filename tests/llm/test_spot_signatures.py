"""Fingerprints, and the pairing of documents with their successors."""

from pyspark.sql import functions as F

from skillscope.llm import spot_signatures as spots

SCHEMA = "doc_id long, text string, fingerprint string"


def test_signatures_follow_anchors():
    # "the" is followed by "cat sat", "on" and the second "the" by "mat today"; the start by "cat sat".
    assert len(spots.signatures("The cat sat on the mat today")) == 4
    assert len(spots.signatures("The cat sat on the mat today, the cat sat")) == 4


def test_every_word_counts_in_texts_with_few_anchors():
    words = [f"item{i}" for i in range(60)]
    prints = {spots.to_fingerprint(" ".join(words[:i] + ["other"] + words[i + 1:])) for i in range(60)}
    whole = spots.to_fingerprint(" ".join(words))
    assert len(prints | {whole}) == 61 and whole == spots.to_fingerprint(" ".join(words))
    assert all(spots.jaccard(whole, p) > 0.5 for p in prints)
    assert spots.to_fingerprint("one two three") != spots.to_fingerprint("one two four")


def test_jaccard():
    a, b = spots.to_fingerprint("The cat sat on the mat today"), spots.to_fingerprint("The cat sat on the roof today")
    assert spots.jaccard(a, b) == 2 / 6
    assert spots.jaccard(a, b, at_least=0.5) == 0 and spots.jaccard(a, a, at_least=0.8) == 1
    assert spots.jaccard("", "") == 1 and spots.jaccard(a, "") == 0
    assert spots.to_fingerprint("the of") != spots.to_fingerprint("of the") and spots.to_fingerprint("...") != ""


def expected(rows):
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (-r[0] if r[0] is not None else 10**9, r[1]))
    out = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        prints = [spots.to_fingerprint(t) for t in (text, edited, after)]
        out.append((i, text, edited, *prints[:2], spots.jaccard(*prints[:2]), spots.jaccard(prints[0], prints[2])))
    return sorted(out, key=str)


def test_edits_take_the_next_document_in_descending_order(spark):
    texts = ["The cat 😀 sat on the mat", "", None, "é", "Der Hund und die Katze schlafen auf dem Sofa " * 50, "x y z"]
    rows = [(7 * i % 101, texts[i % 6]) for i in range(101)] + [(None, "no id"), (5, "again"), (5, "again"), (100, "the top again")]
    got = spots.edited_likeness(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_one_and_no_document(spark):
    one = spots.edited_likeness(spark.createDataFrame([(1, "abcdef", "x")], SCHEMA)).collect()
    assert [r.edited for r in one] == ["abcdab"]
    assert spots.edited_likeness(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_are_alike_and_other_documents_are_not(spark, data_dir):
    rows = spots.edited_likeness(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    r = rows.select(F.avg("near_edited"), F.avg("near_next")).first()
    assert r[0] > 0.4 and r[1] < 0.02

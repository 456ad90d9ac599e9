"""Encoding and decoding against the library on whole texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skillscope.llm import piece_encoding as pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    rng = random.Random(1)
    signs = ["a", "the", "é", " ", "  ", "\n", "\t", "▁", "▁▁", "<s>", "</s>", "<unk>", "<0x0A>", "\x00", "\r\n", "😀", "中文", " ", "1", ".", " ", "ﬁ", "é"]
    return (["", " ", "   ", "\n", "▁", " ▁ ", " a", "a ", "a  b", "x" * 3000, "ab " * 5000]
            + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 30))) for _ in range(1500)])


def check(spark, texts, library):
    model = pieces.read_model(MODEL)
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string").repartition(3)
    rows = (frame.select("text", pieces.encode(F.col("text"), model).alias("ids"), pieces.encode_and_decode(F.col("text"), model).alias("both"))
            .withColumn("back", pieces.decode(F.col("ids"), model)))
    got = rows.collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(r.text or "")
        assert r.ids == want and r.back == library.decode(want), repr(r.text)[:200]
        assert (r.both.ids, r.both.decoded) == (r.ids, r.back)


def test_odd_texts(spark, library):
    check(spark, [None, None, *odd_texts()], library)


def test_documents(spark, data_dir, library):
    check(spark, [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()], library)


def test_a_full_table_starts_anew(library):
    table = pieces.WordTable(library, most=5)
    texts = odd_texts()[:200]
    assert [x.tolist() for x in pieces.encode_texts(texts, table)] == [library.encode(t) for t in texts]


def test_empty_table(spark, library):
    check(spark, [], library)


def test_nulls_among_ids_are_skipped(spark, library):
    ids = library.encode("some words")
    rows = spark.createDataFrame([(None,), ([],), ([None, *ids, None],)], "ids array<int>")
    assert [r[0] for r in rows.select(pieces.decode(F.col("ids"), pieces.read_model(MODEL))).collect()] == ["", "", "some words"]

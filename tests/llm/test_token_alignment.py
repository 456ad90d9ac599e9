import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skillscope.llm import token_alignment
from skillscope.llm.piece_encoding import read_model
from skillscope.llm.text_slices import slices

# Odd texts, made up for the test: marks, bytes without pieces, special names, runs without a space.
TEXTS = ["Two plain words", "Two plain words", "", None, "▁mark", "  two  spaces ", "\n\tä€😀  x　y", "<|endoftext|> <s>", "don't  \n stop",
         "=" * 3000, " " * 700 + "x" + "\n" * 700, "日本語のテキスト", "a\x00b\x1cc\x85d", "word " * 3000, "ab" * 9000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(text, files):
    """Tokens of both as (id, bytes), grouped between the places where both end."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    in_a = [(i, bytes(letter[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
    in_b = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in in_a) != whole or b"".join(x for _, x in in_b) != whole:
        return []
    groups, x, y = [], [], []
    at_a = at_b = 0
    in_b.reverse()
    for i, part in in_a:
        x.append(i)
        at_a += len(part)
        while at_b < at_a:
            j, other = in_b.pop()
            y.append(j)
            at_b += len(other)
        if at_a == at_b:
            groups.append((x, y))
            x, y = [], []
    return groups


def aligned(docs, files):
    return docs.select("id", token_alignment.alignment(F.col("text"), *map(read_model, files)).alias("x")).select("id", "x.*")


@pytest.mark.parametrize("slice_bytes, lane, large", [(4_000_000, 256, 10_000), (500, 4, 3)])
def test_groups_and_links_equal_those_found_token_by_token(files, monkeypatch, slice_bytes, lane, large):
    for name, value in (("LANE_TOKENS", lane), ("LARGE_GROUP", large)):
        monkeypatch.setattr(token_alignment, name, value)
    pair = token_alignment.Pair(*map(read_model, files))
    rows = [r for part in slices(pa.array(TEXTS), slice_bytes) for r in token_alignment._table([t or "" for t in part.to_pylist()], pair).to_pylist()]
    for text, row in zip(TEXTS, rows, strict=True):
        groups = brute(text, files)
        assert row["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert [row["n_a"], row["n_b"], row["n_groups"]] == [sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups)]
        links = {}
        for x, y in groups:
            for i in x:
                for j in y:
                    links[i, j] = links.get((i, j), 0) + 1
        assert {(r["a"], r["b"]): r["times"] for r in row["links"]} == links


def test_scores_count_rows_that_hold_a_link(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    rows = {r.id: r for r in token_alignment.with_link_scores(aligned(docs, files)).collect()}
    links = {i: [(a, b) for x, y in brute(t, files) for a in x for b in y] for i, t in enumerate(TEXTS)}
    count = {}
    for found in links.values():
        for link in set(found):
            count[link] = count.get(link, 0) + 1
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert len(rows) == len(TEXTS)
    for i, found in links.items():
        assert (rows[i].n_links, rows[i].n_best, rows[i].count_sum) == (len(found), sum(count[k] == best[k[0]] for k in found), sum(count[k] for k in found))


def test_no_rows(spark, files):
    docs = spark.createDataFrame([], "id long, text string")
    assert token_alignment.with_link_scores(aligned(docs, files)).count() == 0


def test_merges_out_of_order_are_refused(files):
    model = json.loads(read_model(files[0]))
    model["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        token_alignment.Pair(json.dumps(model).encode(), read_model(files[1]))

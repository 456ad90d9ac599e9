"""The operators of this package over the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skillscope.llm import (decontamination, license_scan, personal_data, piece_encoding, prefix_trie, secret_scan, simhash, source_mix, spot_signatures,
                            token_alignment, toxicity, vector_search)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors, by whole-number inner product, of every 50th embedding."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. One labelled document in five is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it holds against an edit and against other text."""
    rows = spot_signatures.edited_likeness(_table(spark, sf_dir, "documents"))
    return rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = license_scan.scanned(docs, license_scan.rarity_order(docs))
    phrases, notices = (F.transform(c, lambda x: x["label"]) for c in ("phrase_places", "notice_places"))
    likeness = F.array_max(F.transform("notice_places", lambda x: x["likeness"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.get("phrase_places", F.lit(0))["start"].cast("long").alias("first_word"),
        F.get("phrase_places", F.size("phrase_places") - 1)["start"].cast("long").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.concat(phrases, notices)).alias("labels"),
        F.coalesce(likeness, F.when(F.size("phrase_places") > 0, 0.5), F.lit(0.0)).alias("score"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over 3-word shingles differs in two bits at most."""
    groups = simhash.near_groups(_table(spark, sf_dir, "documents"), words_per_shingle=3, most=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _span_text(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: known formats, and strings that look random."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = secret_scan.with_secrets(docs, secret_scan.fit(secret_scan.labelled_tokens(docs)))
    return rows.select("doc_id", *_counts(F.col("known_secrets"), secret_scan.KINDS[:3]),
                       F.sha2(_span_text("known_secrets"), 256).alias("base_sha256"), _span_text("secrets").alias("spans"))


def source_mix_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    rows = source_mix.taken_words(*source_mix.mixed_blocks(_table(spark, sf_dir, "documents")))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + (u["to_word"] - u["from_word"]) * u["times"])
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: plain formats, and what the random field adds."""
    found = personal_data.find(F.col("text"), personal_data.trained_weights())
    rows = (_table(spark, sf_dir, "documents").select("doc_id", found.alias("all"))
            .withColumn("plain", F.filter("all", lambda s: s["plain"])))
    return rows.select("doc_id", *_counts(F.col("plain"), personal_data.KINDS),
                       F.sha2(_span_text("plain"), 256).alias("base_sha256"), _span_text("all").alias("spans"))


def piece_ids(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = piece_encoding.read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = (_table(spark, sf_dir, "documents").select("doc_id", piece_encoding.encode_and_decode(F.col("text"), model).alias("pieces"))
               .select("doc_id", "pieces.*"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut every document, and how common its links are."""
    files = (piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.alignment(F.col("text"), *files)
    rows = _table(spark, sf_dir, "documents").select("doc_id", aligned.alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = token_alignment.with_link_scores(rows.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of every document that stand in a window of a benchmark item, and these items."""
    rows = decontamination.with_test_spans(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["from_word"])
    return rows.select("document.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def _joined_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids are first joined in ranges. The digest then takes in one range after another, so a node
    with very many conversations needs no more memory than others.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for row, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if row == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = row, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())])
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    ranges = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(ids.alias("ids"))
    return ranges.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digests, "node bigint, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, how far it is shared, and who ends there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    rows = trie.nodes.join(_joined_digests(trie.ends), "node", "left")
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                       F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

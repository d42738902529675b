"""Named jobs over the stored tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import benchmark_leaks, bpe, hamming_topk, packing, passages, quality, repeated_bytes, simhash, token_alignment, vantage_knn, wrappers
from orderpulse.sources.tables import read_table

QUERY_SHARE = 100
KEEP_SCORE = 0.7


def similar_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest rows by sign code for every hundredth embedding; returns query_id, rank, vec_id, distance."""
    rows = read_table(spark, data_dir, "embeddings").where(vantage_knn.usable(F.col("embedding")))
    codes = rows.select("vec_id", hamming_topk.sign_code(F.col("embedding")).alias("code"))
    found = hamming_topk.nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_SHARE == 0), "vec_id", "code")
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), F.col("score").cast("int").alias("distance"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest rows by Euclidean distance for every hundredth embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    found = vantage_knn.nearest_vectors(rows, rows.where(F.col("vec_id") % QUERY_SHARE == 0), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to.

    ``tokenizer`` is the path of a tokenizer file with word ends; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), file.read())
    return encoded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the bar for keeping it."""
    scored = quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 words, equal texts apart, with the text of each placed part."""
    return packing.pack_texts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other side matter."""
    found = wrappers.extract_pages(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated strings of 400 bytes: sizes, a digest of the rest, and the rest as text.

    A cut can divide a character; what is left of it shows as U+FFFD in ``text``.
    """
    found = repeated_bytes.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one, with its bytes in both texts."""
    found = passages.shared_passages(read_table(spark, data_dir, "documents")).drop("text_key")
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"})


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens cover every document: counts, and a digest of the aligned groups of ids.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as bpe, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        found = token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), bpe.read(), pieces.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that also stand in test items, and a digest of those items' ids."""
    found = benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

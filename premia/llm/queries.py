"""Jobs over a data folder, one for each operator: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm import decontamination, language, markov, neardup, neighbours, repeats, search, tokenizer, warc
from premia.llm import vector_codes as compression
from premia.llm.stored import stored
from premia.session import new_run_dir
from premia.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, how many of their words, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"]))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(language.training_rows(docs))
    found = language.identify(docs.select("doc_id", "text"), model, carry=["doc_id"])
    return found.select("doc_id", (language.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer.load_ranks(ranks_path or tokenizer.default_ranks_path())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = tokenizer.decode(tokenizer.encode(docs, ranks), ranks)
    return found.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    found = markov.score_texts(docs, language.fold("doc_id", 7) != 2)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by sets of three words; its first one is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = neardup.near_duplicates(docs, words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes, and a digest of what is left without them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: payload digests, and which records refer to others."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder, payloads=False)
    return found.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, what that loses, in all and by label, and a digest of the codebooks."""
    found = compression.compress(read_table(spark, data_dir, "embeddings"), carry=["vec_id", "label"])
    numbers = ",".join(str(x) for book in found.books for x in book.entries.ravel())
    codes = stored(found.rows, "vector-codes")
    rows, labels = codes.alias("r"), codes.groupBy("label").agg(F.sum("error").alias("label_error")).alias("l")
    return rows.join(labels, F.col("r.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents most like each item of the benchmark, by the words they share."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

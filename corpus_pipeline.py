"""From raw documents to token ids: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm import decontamination, language, neardup, repeats, tokenizer
from premia.llm.stored import stored
from premia.session import new_run_dir
from premia.sources.tables import read_table

#: Passages of so many words go if they occur more than once: all that are longer than 50 words.
PASSAGE_WORDS = 51


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, since they hold no letter."""
    model = language.fit(language.training_rows(docs))
    marked = language.identify(docs.withColumnsRenamed({c: f"in_{c}" for c in docs.columns}), model, "in_text")
    return marked.where(marked.lang_pred != language.UNKNOWN).select(*[marked[f"in_{c}"].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are in no group.

    Rows are told apart by a number of their own, so a null or repeated ``doc_id`` costs no document.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = neardup.near_duplicates(rows.select("number", "row.text"), key="number")
    first = groups.where("number = component_id").select("number")
    return rows.join(first, "number", "left_semi").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once, and drop documents of which nothing but blanks is left."""
    whole = docs.select("text", F.struct("*").alias("row"))
    left = repeats.remove_repeats(whole, length=PASSAGE_WORDS, words=True).withColumn("kept", F.col("kept").cast("string"))
    some = left.where((F.col("n_removed") == 0) | F.col("kept").rlike(r"\S"))
    told = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")), "n_chars": F.char_length("kept").cast("long")}
    return some.select(*[told.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the columns that describe it."""
    return tokenizer.encode(docs, tokenizer.load_ranks(tokenizer.default_ranks_path()))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("repeats", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

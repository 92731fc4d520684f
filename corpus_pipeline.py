"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, folder) that takes documents (``doc_id,
text, lang, source, n_chars``) and returns those it keeps, with the same columns; the
last returns pieces of tokens with their places in sequences.  ``run`` writes each
stage's result to a table in the shared folder and starts the next from it.

Rows with a null in any column, repeated rows and empty tables pass through all
stages; the stages say what becomes of them.  Documents without an id are never near-duplicates
of others, and stay.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import language, mixing, packing, secret_scan, simhash
from eventlake.session import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text, and drop documents without one: null texts and texts without a letter.

    Without any labels to learn from, ``lang`` stays null.
    """
    profiles = language.learn_profiles(docs.select("text", "lang", "doc_id"))
    if not profiles:  # no labels to learn from, so nothing to compare with
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    # Generated, so that the condition below doesn't predict every language a second time.
    found = docs.select(*COLUMNS, F.explode(F.array(language.predict_language(F.col("text"), profiles)["lang"])).alias("found"))
    return found.where(F.col("found") != language.UNKNOWN).withColumn("lang", F.col("found")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; repeated rows stay once."""
    first = simhash.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)
    return kept.unionByName(docs.where("doc_id is null").select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return docs.select("doc_id", secret_scan.redact(F.col("text")).alias("text"), "lang", "source").select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their shares, in the order of training.

    Documents stay whole: a pass that takes half of a document or more takes all of it.
    Rows that share an id are copies of one document, each with its own part in the mix;
    without an id, rows that share a text are.
    """
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.md5("text"))))
    mixed = mixing.copies(mixing.mix(docs.select(F.col("_key").alias("doc_id"), "text", "source"))).withColumnRenamed("doc_id", "_key")
    return docs.dropDuplicates(["_key"]).join(mixed, "_key").repartitionByRange("position").sortWithinPartitions(
        "position").select(*COLUMNS)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows of a written table in the order of writing; Spark deals files to tasks by size.

    Rows that don't come straight from files stay as they are.
    """
    name = F.col("_metadata.file_name")
    order = [F.length(name), name, F.col("_metadata.row_index")]  # part-100000 comes after part-99999
    try:
        placed = docs.select(*COLUMNS, F.struct(*order).alias("_place"))
    except AnalysisException:
        return docs
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack all documents in order; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    return packing.pack(in_written_order(docs), tokenizer_dir or os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

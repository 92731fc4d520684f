"""The reports of this subpackage as functions of (spark, folder), each over a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import (fill_in_middle, filter_audit, language, line_rules, mixing, neighbours, packing, quality_model,
                           repeats, secret_scan, sharding, simhash)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.secret_report(_documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.language_report(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a training run takes of each document, and when."""
    return mixing.mixing_report(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return simhash.near_duplicate_report(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of a document in a training sequence; needs the environment's TOKENIZER_DIR."""
    return packing.packing_report(_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones."""
    return repeats.repeats_report(_documents(spark, folder))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return sharding.sharding_report(_documents(spark, folder))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each embedding."""
    return neighbours.near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules."""
    return line_rules.line_rules_report(_documents(spark, folder))


def filled_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for learning to fill in a middle."""
    return fill_in_middle.fill_in_middle_report(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, as learned from the labelled ones."""
    return quality_model.quality_report(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit.filter_audit_report(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))

"""Cleans a table of documents for training a language model, stage by stage.

Every stage takes (spark, docs, data_dir) and returns what it keeps, in the columns of docs; the last returns
the packed sequences. Each result is stored as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm import language, packing, repeats, similar
from astroflux.llm.storage import stored


def _by_place(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns named by their place, which clash with no column that a stage adds, and each one's new name."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any text in a language: null ones and those without a letter."""
    rows, names = _by_place(docs)
    found = language.identify_language(rows, language.learn_profiles(docs), text=names["text"])
    return found.where("has_letter").select(*rows.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, that with the smallest id: five-word runs at least 80 % alike.

    Ids may be repeated or null, so rows are told apart by a number of their own; a null id comes last.
    """
    rows, names = _by_place(docs)
    rows = stored(rows.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    ids = rows.select("row_number", F.col(names["doc_id"]).alias("doc_id"))
    groups = similar.similar_groups(rows, key="row_number", text=names["text"]).join(ids, "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"]
    kept = groups.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(kept, "component_id").where("row_number != kept").select("row_number")
    return rows.join(copies, "row_number", "anti").select(*names.values()).toDF(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document holds; documents cut to nothing go.

    A column n_chars, if there is one, follows the text.
    """
    rows, names = _by_place(docs)
    cut = repeats.remove_repeats(rows, names["doc_id"], names["text"]).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in names:
        length = F.length(names["text"]).cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn(names["n_chars"], F.when(F.col("n_removed") > 0, length).otherwise(F.col(names["n_chars"])))
    return cut.select(*rows.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("n-gram similarity join", one_of_each_group),
    ("passage deduplication", without_repeats),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

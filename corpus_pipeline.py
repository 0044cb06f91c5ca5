"""Build training sequences from raw documents: filter toxicity, deduplicate documents and passages, then pack.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. Every stage except
the last preserves its input columns, including extra ones. Null texts are treated as empty and remain null, and empty
input produces empty output. See each operator for how it handles ties, duplicate rows and null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from classmill.llm.jobs import (
    BYTE_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    with_checksums,
)
from classmill.llm.packing import pack_documents
from classmill.llm.repeated_passages import remove_repeated_passages
from classmill.llm.simhash import drop_near_duplicates
from classmill.llm.tokenizing import tokenizer_path
from classmill.llm.toxicity import drop_toxic, fit_toxicity
from classmill.workspace import materialize, drop_scratch_tables, eager_shuffle_cleanup


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the documents in `labels` and keep all documents scoring below 0.7."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents and recompute `n_chars`. Rows left empty are kept."""
    deduped_df = remove_repeated_passages(docs, length=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    return with_checksums(
        pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), capacity=2048)
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            result = materialize(stage(spark, docs, sf_dir))
            drop_scratch_tables(docs)
            docs = result
    return docs

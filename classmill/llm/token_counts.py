"""Exact token count statistics for a corpus, computed from a histogram of document lengths.

The corpus is tokenized once. In a corpus of T tokens the distinct lengths sum to at most T, so the histogram has at
most sqrt(2T) + 1 rows. Totals, quantiles and truncation statistics for any context limit come from that small table.

Texts are counted in full regardless of length, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    when,
)

from classmill.llm.arrays import split_batches_by_size
from classmill.llm.tokenizing import BATCH_BYTES, broadcast_file, text_encoder
from classmill.operators.ordering import running_totals
from classmill.tasks import Batches, map_batches
from classmill.workspace import materialize


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the document count (`n_docs`) per length (`n_tokens`), plus the `with_suffix_sums` columns.

    Duplicate rows are counted, and null and empty texts have length 0. Empty input returns no rows.
    """
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_file)

    def count_lengths(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            lengths = (
                text_encoder(tokenizer.value).encode(batch["text"]).value_lengths()
            )
            yield pa.record_batch(
                list(np.unique_counts(lengths.to_numpy().astype(np.int64))),
                ["n_tokens", "n_docs"],
            )

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    counts = map_batches(
        docs.select(text), count_lengths, "n_tokens bigint, n_docs bigint"
    )
    return with_suffix_sums(
        materialize(counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add statistics to an (`n_tokens`, `n_docs`) histogram, using cumulative sums in descending length order.

    `docs_longer` counts the documents longer than `n_tokens`, and `share_within` is the fraction that are not.
    `tokens_kept` and `tokens_lost` count the tokens retained and truncated with `n_tokens` as the context limit.
    `total_docs` and `total_tokens` are corpus totals.
    """
    sum_exprs = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}
    suffix_sums = running_totals(
        counts.select("n_tokens", "n_docs"), [], [desc("n_tokens")], sum_exprs
    )
    docs_longer = col("docs_through") - col("n_docs")
    tokens_lost = col("tokens_through") - col("docs_through") * col("n_tokens")
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        docs_longer.alias("docs_longer"),
        ((col("docs_total") - docs_longer) / col("docs_total")).alias("share_within"),
        (col("tokens_total") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        col("docs_total").alias("total_docs"),
        col("tokens_total").alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` covering at least that fraction of documents."""
    decimal_probs = array(
        [lit(Decimal(str(prob))).cast("decimal(13, 12)") for prob in probabilities]
    )
    exploded = histogram.withColumn("share", explode(decimal_probs))
    candidates = exploded.filter(
        col("total_docs") - col("docs_longer") >= col("share") * col("total_docs")
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_truncated` and `tokens_kept` for each `context_limit`, which need not appear in the histogram."""
    limit = col("context_limit")
    docs_at_or_above = col("docs_longer") + col("n_docs")
    tokens_kept = col("tokens_kept") - docs_at_or_above * (col("n_tokens") - limit)
    length_over_limit = when(col("n_tokens") > limit, col("n_tokens"))
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    return exploded.groupBy("context_limit").agg(
        coalesce(min_by(docs_at_or_above, length_over_limit), lit(0)).alias(
            "docs_truncated"
        ),
        coalesce(min_by(tokens_kept, length_over_limit), F.max("total_tokens")).alias(
            "tokens_kept"
        ),
    )

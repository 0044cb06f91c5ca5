"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer 1980).

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_(n-1)(word | shorter context)

P_0 is uniform over the training vocabulary plus one unknown word. The weight w depends on the order and on the bucket
of the context count, and is 0 for an unseen context. It is fitted by expectation-maximisation on a *deleted* split of
the training documents, using counts from the *retained* split; scoring then uses the counts from both splits.

Counts cover every training token, with no frequency cut-off, and stay distributed: each block of documents queries
hash shards for its n-gram counts (`exchange`). A context's count equals that of the shorter n-gram one token earlier,
so there is no grouping by context and frequent words cause no task skew. N-grams are identified by 64-bit hashes.

Texts are never truncated for counting or scoring. Other columns are ignored, and an empty table produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from classmill.llm.arrays import (
    byte_view,
    mark_run_starts,
    list_column,
    lengths_to_offsets,
    reduce_over_runs,
    pack,
    mix64,
    split_batches_by_size,
    split_words,
    unpack,
    restore_order,
)
from classmill.llm.documents import select_texts
from classmill.llm.exchange import (
    Replies,
    generate_block_ids,
    query_shards,
    apply_replies,
    map_blocks,
    materialize_blocks,
)
from classmill.tasks import Batches, map_batches
from classmill.workspace import materialize, drop_scratch_tables, eager_shuffle_cleanup

ROLES = RETAINED, DELETED, HELD_OUT = range(3)
BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, n_tokens bigint, lengths binary, vocabulary array<bigint>, tokens binary"
SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Words never contain whitespace, so the leading space keeps these sentinels distinct from real tokens.
BEGIN = xxh3_64_intdigest(b" begin")
END = xxh3_64_intdigest(b" end")
BUCKETS_PER_DOUBLING = 2
BUCKETS = 64 * BUCKETS_PER_DOUBLING
RATIO_STEPS_PER_DOUBLING = 32
EM_ROUNDS = 200


@dataclass(frozen=True)
class Mixture:
    """Training set sizes and the interpolation weights for each n-gram order and context bucket."""

    documents: int
    tokens: int
    vocabulary: int
    weights: tuple[np.ndarray, ...] = ()

    def estimates(
        self, counts: Sequence[np.ndarray], doc_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each token's maximum-likelihood estimate and context bucket per order, given its n-gram counts."""
        context_counts = np.full(len(counts[0]), self.tokens)
        for ngram_counts in counts:
            denominator = np.maximum(context_counts, 1)
            yield ngram_counts / denominator, (
                np.log2(denominator) * BUCKETS_PER_DOUBLING
            ).astype(np.int64) + (context_counts > 0)
            context_counts = np.roll(ngram_counts, 1)
            context_counts[doc_starts] = self.documents

    def probabilities(
        self, counts: Sequence[np.ndarray], doc_starts: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, interpolated over the orders that have fitted weights."""
        probs = np.full(len(counts[0]), 1 / (self.vocabulary + 1))
        for weights, (estimate, bucket) in zip(
            self.weights, self.estimates(counts, doc_starts)
        ):
            probs += weights[bucket] * (estimate - probs)
        return probs


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    n_folds: int = 10,
    block_bytes: int = 8 << 20,
) -> tuple[DataFrame, Mixture]:
    """Train on rows that are not `held_out` (null means held out) and return scores for all rows, plus the model.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended; null or empty text has only the
    end token. Training documents are hashed by id into `n_folds` folds, one of which is used to fit the weights.

    Output columns: `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score` (log10
    probability under add-one unigrams) and `score` (under the model). Duplicate rows are counted and returned once per
    occurrence. With no training rows, the vocabulary contains only the unknown word and all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    is_deleted = pmod(xxhash64("doc_id"), lit(n_folds)) == 0
    role = (
        when(coalesce(held_out, lit(True)), HELD_OUT)
        .when(is_deleted, DELETED)
        .otherwise(RETAINED)
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = materialize_blocks(
            map_batches(
                select_texts(docs, role.alias("role")),
                partial(_build_token_blocks, block_bytes),
                BLOCK_SCHEMA,
            )
        )
        n_blocks, doc_counts, token_counts = _collect_block_stats(blocks)
        vocab_size = (
            blocks.filter(_role() != HELD_OUT)
            .select(explode("vocabulary"))
            .distinct()
            .count()
        )
        shards = sum(token_counts) * 8 // block_bytes + 1
        request_blocks = blocks.select("block", "lengths", "vocabulary", "tokens")
        replies = [
            query_shards(
                request_blocks,
                partial(_build_count_requests, n, shards),
                _sum_counts,
                shards,
                n,
            )
            for n in range(1, order + 1)
        ]

        retained_model = _fit_weights(
            blocks,
            n_blocks,
            replies,
            Mixture(doc_counts[RETAINED], token_counts[RETAINED], vocab_size),
        )
        model = replace(
            retained_model,
            documents=sum(doc_counts[:HELD_OUT]),
            tokens=sum(token_counts[:HELD_OUT]),
        )
        scores = materialize(
            apply_replies(
                blocks, n_blocks, replies, partial(_score_block, model), SCORE_SCHEMA
            )
        )
        drop_scratch_tables(blocks, *[table for tables in replies for table in tables])
    return scores, model


def expectation_maximisation(
    bucket: np.ndarray, ratio: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights that maximise held-out likelihood, with pseudocounts of 0.5 to avoid weights of 0 or 1.

    Each entry represents `count` tokens in `bucket` with likelihood `ratio` between this order and the lower orders.
    """
    weights = np.full(BUCKETS, 0.5)
    bucket_totals = np.bincount(bucket, count, BUCKETS)
    for _ in range(EM_ROUNDS):
        weighted_ratio = weights[bucket] * ratio
        weights = (
            np.bincount(
                bucket,
                count * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
                BUCKETS,
            )
            + 0.5
        ) / (bucket_totals + 1)
    weights[0] = 0
    return weights


def _role() -> Column:
    """Return the role shared by a block's documents. It is encoded in the block id so replies can be filtered too."""
    return col("block") % len(ROLES)


def _build_token_blocks(block_bytes: int, batches: Batches) -> Batches:
    for base_id, batch in zip(
        generate_block_ids(), split_batches_by_size(batches, "text", block_bytes)
    ):
        roles = batch["role"].to_numpy()
        for role in np.unique(roles).tolist():
            role_batch = batch.filter(roles == role)
            data, offsets = byte_view(role_batch["text"])
            words, doc_bounds = split_words(
                LOWERCASE_TABLE[data], offsets, IS_WORD_BYTE[data]
            )
            vocabulary = np.array(
                [END, *map(xxh3_64_intdigest, words.dictionary.to_pylist())], np.uint64
            )
            tokens = np.insert(words.indices.to_numpy() + 1, doc_bounds[1:], 0)
            yield pa.record_batch(
                {
                    "block": [base_id * len(ROLES) + role],
                    "doc_ids": list_column(
                        role_batch["doc_id"], [0, role_batch.num_rows]
                    ),
                    "n_tokens": [len(tokens)],
                    "lengths": [pack(np.diff(doc_bounds) + 1)],
                    "vocabulary": list_column(
                        vocabulary.view(np.int64), [0, len(vocabulary)]
                    ),
                    "tokens": [pack(tokens)],
                }
            )


def _collect_block_stats(blocks: DataFrame) -> tuple[int, list[int], list[int]]:
    """Return the block count (at least 1) and the document and token counts per role."""
    rows = (
        blocks.groupBy(_role())
        .agg(F.count("*"), F.sum(size("doc_ids")), F.sum("n_tokens"))
        .collect()
    )
    stats_by_role = {role: stats for role, *stats in rows}
    block_counts, doc_counts, token_counts = zip(
        *[stats_by_role.get(role, (0, 0, 0)) for role in ROLES]
    )
    return max(1, sum(block_counts)), list(doc_counts), list(token_counts)


def _document_starts(block: dict) -> np.ndarray:
    return lengths_to_offsets(unpack(block["lengths"]))[:-1]


def _hash_ngrams(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to `order`."""
    word_hashes = (
        block["vocabulary"].to_numpy().view(np.uint64)[unpack(block["tokens"])]
    )
    doc_starts = _document_starts(block)
    yield (ngrams := word_hashes)
    for _ in range(1, order):
        contexts = np.roll(ngrams, 1)
        contexts[doc_starts] = BEGIN
        yield (ngrams := mix64(contexts) + word_hashes)


def _build_count_requests(
    order: int, shards: int, block: dict, due: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return (n-gram hash, training count, deleted-split count) records and their shard ids for the shards in `due`."""

    def get_shard_ids(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * shards >> 32).view(np.int64)

    *_, ngrams = _hash_ngrams(block, order)
    shard_ids = get_shard_ids(ngrams)
    role = block["block"] % len(ROLES)
    keys, counts = np.unique(
        ngrams.compress((shard_ids >= due.start) & (shard_ids < due.stop)),
        return_counts=True,
    )
    return np.stack(
        [keys.view(np.int64), counts * (role != HELD_OUT), counts * (role == DELETED)]
    ), get_shard_ids(keys)


def _sum_counts(shard: int, records: np.ndarray) -> np.ndarray:
    """Return each n-gram's total training count and, for blocks in the deleted split only, its count in that split."""
    sort_indices = np.argsort(records[0])
    keys, train_counts, deleted_counts = records.take(sort_indices, 1)
    totals = [
        reduce_over_runs(np.add, counts, mark_run_starts(keys))
        for counts in (train_counts, deleted_counts)
    ]
    return restore_order(
        np.stack([totals[0], totals[1] * (deleted_counts > 0)]), sort_indices
    )


def _expand_counts_to_tokens(
    block: dict, counts: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Expand the counts of a block's distinct n-grams to one count per token, for each order."""
    ngrams = _hash_ngrams(block, len(counts))
    return [
        ngram_counts[np.unique(keys, return_inverse=True)[1]]
        for ngram_counts, keys in zip(counts, ngrams)
    ]


def _fit_weights(
    blocks: DataFrame, n_blocks: int, replies: list[Replies], model: Mixture
) -> Mixture:
    """Fit weights one order at a time on all deleted-split tokens, aggregated by bucket and finely binned ratio."""

    def compute_retained_counts(block: dict, *answers: np.ndarray) -> dict:
        counts = _expand_counts_to_tokens(
            block,
            [train_counts - deleted_counts for train_counts, deleted_counts in answers],
        )
        return {
            "lengths": [block["lengths"]],
            "counts": [[pack(ngram_counts) for ngram_counts in counts]],
        }

    def build_histogram(lower_model: Mixture, block: dict) -> dict:
        counts = [
            unpack(scalar.as_py())
            for scalar in block["counts"][: len(lower_model.weights) + 1]
        ]
        doc_starts = _document_starts(block)
        *_, (estimate, bucket) = lower_model.estimates(counts, doc_starts)
        with np.errstate(divide="ignore"):
            ratio_bins = np.round(
                np.log2(estimate / lower_model.probabilities(counts, doc_starts))
                * RATIO_STEPS_PER_DOUBLING
            )
        events = pa.table(
            {"bucket": bucket, "ratio": np.exp2(ratio_bins / RATIO_STEPS_PER_DOUBLING)}
        )
        return (
            events.group_by(events.column_names, use_threads=False)
            .aggregate([([], "count_all")])
            .to_pydict()
        )

    is_deleted = _role() == DELETED
    deleted_replies = [
        [table.filter(is_deleted) for table in tables] for tables in replies
    ]
    schema = "lengths binary, counts array<binary>"
    deleted_blocks = materialize_blocks(
        apply_replies(
            blocks.filter(is_deleted),
            n_blocks // len(ROLES) + 1,
            deleted_replies,
            compute_retained_counts,
            schema,
        )
    )
    for _ in replies:
        block_histograms = map_blocks(
            deleted_blocks,
            partial(build_histogram, model),
            "bucket bigint, ratio double, count_all bigint",
        )
        histogram = (
            block_histograms.groupBy("bucket", "ratio").sum("count_all").toArrow()
        )
        weights = expectation_maximisation(
            *[column.to_numpy() for column in histogram.columns]
        )
        model = replace(model, weights=(*model.weights, weights))
    drop_scratch_tables(deleted_blocks)
    return model


def _score_block(model: Mixture, block: dict, *answers: np.ndarray) -> dict:
    counts = _expand_counts_to_tokens(
        block, [train_counts for train_counts, _ in answers]
    )
    doc_starts = _document_starts(block)
    add_one_probs = (counts[0] + 1) / (model.tokens + model.vocabulary + 1)
    return {
        "doc_id": block["doc_ids"],
        "held_out": np.full(len(doc_starts), block["block"] % len(ROLES) == HELD_OUT),
        "n_tokens": unpack(block["lengths"]),
        "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), model.tokens),
        "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
        "score": np.add.reduceat(
            np.log10(model.probabilities(counts, doc_starts)), doc_starts
        ),
    }

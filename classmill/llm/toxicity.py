"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence, and noisy-or combines the scores: P(document) = 1 - prod(1 - P(sentence)) (Maron
and Lozano-Pérez 1998). Only documents are labelled. Maximising the label likelihood lowers every sentence score in a
clean document and raises the top scores in a toxic one, so the same model also locates the offending sentences.

Harmless sentences have small nonzero scores, which would accumulate until any long document looked toxic. To prevent
this, the model learns a noise floor from clean sentences. Within a text, the combined contribution of the sentences at
or below the floor is capped at that of a single sentence at the floor.

Only the text column is scored, without truncation. Null and empty texts have no sentences and score 0. Duplicate rows
are each scored, other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
)

from classmill.llm.arrays import (
    LOW_32_MASK,
    mark_run_starts,
    index_ranges,
    list_column,
    split_batches_by_size,
)
from classmill.llm.documents import make_arrow_udf, text_hash, select_texts
from classmill.llm.exchange import iter_block_rows
from classmill.llm.sentence_features import Sentences
from classmill.tasks import Batches, map_batches, repartition_small_scan
from classmill.workspace import (
    cached,
    materialize,
    drop_scratch_tables,
    eager_shuffle_cleanup,
)

BATCH_BYTES = 2 << 20
PREDICTION_SCHEMA = "score double, offending array<struct<start: bigint, score: double, sentence: string>>"
INITIAL_BIAS = -7.0
# Each step is a full pass over the sample, so training uses a few large steps and fast-decaying moment estimates.
TRAINING_STEPS = 40
MOMENT_DECAY = 0.7
SAMPLE_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class SentenceModel:
    """Logistic model of sentence toxicity. The log-odds are `bias` plus the `weights` of the `features` present.

    `features` is sorted. `floor` is the maximum hazard, -ln(1 - score), of any sentence in a clean training text.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    floor: float

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return the noisy-or `score` and the `offending` sentences of each text."""
        sentences = Sentences.of(texts)
        sent_idx, feat_idx = sentences.occurrences(self.features)
        hazard = np.logaddexp(
            0,
            self.bias
            + np.bincount(sent_idx, self.weights[feat_idx], len(sentences.content)),
        )
        is_noise = hazard <= self.floor
        noise_sums = np.bincount(sentences.text_of, hazard * is_noise, len(texts))
        hazard[is_noise] *= (self.floor / np.maximum(noise_sums, self.floor))[
            sentences.text_of[is_noise]
        ]
        scores = -np.expm1(-hazard)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        offending_fields = [
            sentences.start[flagged],
            scores[flagged],
            sentences.content.take(flagged).cast(pa.string()),
        ]
        offending = list_column(
            pa.StructArray.from_arrays(
                offending_fields, ["start", "score", "sentence"]
            ),
            np.searchsorted(sentences.text_of[flagged], np.arange(len(texts) + 1)),
        )
        text_scores = 0 - np.expm1(
            -np.bincount(sentences.text_of, hazard, len(texts)).astype(float)
        )
        return pa.StructArray.from_arrays(
            [text_scores, offending], ["score", "offending"]
        )


@dataclass(frozen=True)
class Bags:
    """A batch of labelled texts, stored as an inverted index from features to sentences.

    Sentences without features are only counted. The methods take `theta`: all feature weights followed by the bias.
    """

    toxic: np.ndarray
    weight: np.ndarray
    n_plain: np.ndarray
    text_of: np.ndarray
    features: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, vocabulary: np.ndarray) -> Bags:
        """Build bags from (non-empty `text`, `toxic`, `weight`) rows and a sorted feature `vocabulary`."""
        sentences = Sentences.of(batch["text"])
        sent_idx, feat_idx = sentences.occurrences(vocabulary)
        is_start = mark_run_starts(sent_idx)
        pairs = np.sort(feat_idx << 32 | np.cumsum(is_start) - 1)
        text_idx = sentences.text_of[sent_idx[is_start]]
        n_sentences, n_with_features = (
            np.bincount(idx, minlength=len(batch))
            for idx in (sentences.text_of, text_idx)
        )
        feature_groups = np.unique(pairs >> 32, return_index=True, return_counts=True)
        indexes = [
            array.astype(np.int32)
            for array in (text_idx, *feature_groups, pairs & LOW_32_MASK)
        ]
        return cls(
            np.asarray(batch["toxic"]),
            np.asarray(batch["weight"]),
            n_sentences - n_with_features,
            *indexes,
        )

    def gradient(self, theta: np.ndarray) -> np.ndarray:
        """Return the gradient of the weighted negative log-likelihood of the labels."""
        hazard, text_hazard = self._hazards(theta)
        text_grad = self.weight * np.where(
            self.toxic, np.exp(-text_hazard) / np.expm1(-text_hazard), 1
        )
        sentence_grad = text_grad[self.text_of] * -np.expm1(-hazard)
        grad = np.zeros_like(theta)
        grad[self.features] = np.add.reduceat(
            sentence_grad.take(self.sentence), self.starts
        )
        grad[-1] = sentence_grad.sum() + text_grad @ self.n_plain / (
            1 + np.exp(-theta[-1])
        )
        return grad

    def highest_clean_hazard(self, theta: np.ndarray) -> float:
        """Return the maximum sentence hazard in clean texts, excluding texts that score above 0.5 as mislabelled."""
        hazard, text_hazard = self._hazards(theta)
        return hazard[(~self.toxic & (text_hazard <= np.log(2)))[self.text_of]].max(
            initial=0
        )

    def _hazards(self, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hazard of each sentence with features, and of each text. Most weights are 0 and are skipped."""
        weights, bias = theta[self.features], theta[-1]
        active = np.flatnonzero(weights > 0)
        sent_idx = self.sentence[index_ranges(self.starts[active], self.counts[active])]
        hazard = np.logaddexp(
            0,
            bias
            + np.bincount(
                sent_idx, weights[active].repeat(self.counts[active]), len(self.text_of)
            ),
        )
        return hazard, np.bincount(
            self.text_of, hazard, len(self.toxic)
        ) + self.n_plain * np.logaddexp(0, bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 32 << 20,
    sample_docs: int = 100_000,
    l1_penalty: float = 0.1,
) -> SentenceModel:
    """Train a toxicity model on the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Texts are deduplicated. Each class is downsampled by hash to roughly fit `sample_bytes` and `sample_docs`, keeping
    texts whole, and reweighted to compensate. The executors select the features associated with toxic texts and index
    their occurrences in the sample. They cache the index and return only summed gradients at each training step.
    Weights are non-negative, and L1 regularisation of strength `l1_penalty` keeps them sparse.

    Null ids and labels are ignored, and conflicting labels for an id or a text resolve to 1. Without toxic examples,
    all scores stay low.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        sample = materialize(
            _sample_labelled_texts(docs, labels, sample_bytes, sample_docs)
        )
        features = _select_candidate_features(repartition_small_scan(sample))
        n_partitions = (
            sample.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // SAMPLE_BYTES_PER_TASK + 1
    with cached(
        _build_bags(sample.repartition(n_partitions, "text"), features)
    ) as bags:
        theta = _maximise_likelihood(bags, len(features), l1_penalty)
        base_hazard = np.logaddexp(0, theta[-1:])
        floor = reduce(
            np.maximum,
            _aggregate_bags(bags, Bags.highest_clean_hazard, np.maximum, theta),
            base_hazard,
        )
    drop_scratch_tables(sample)
    active = np.flatnonzero(theta[:-1] > 0)
    return SentenceModel(
        features[active], theta[active], float(theta[-1]), floor.item()
    )


def score_toxicity(
    docs: DataFrame, model: SentenceModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `offending` sentences, with their `start` (UTF-8 bytes) and `score`."""
    prediction = _predict_toxicity(docs, model, sentence_threshold).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_predict_toxicity(docs, model, np.inf)["score"] < threshold)


def _predict_toxicity(
    docs: DataFrame, model: SentenceModel, sentence_threshold: float
) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", BATCH_BYTES
        )
        return pa.concat_arrays(
            [model.judge(batch["text"], sentence_threshold) for batch in batches]
        )

    return make_arrow_udf(docs, predict, PREDICTION_SCHEMA)(make_valid_utf8("text"))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_bytes: int, sample_docs: int
) -> DataFrame:
    """Sample distinct (`text`, `toxic`, `weight`) rows using hashes and sizes, so only sampled texts are shuffled."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    hashed = select_texts(docs, text_hash())
    sizes = hashed.select(
        "doc_id", "text_hash", octet_length("text").alias("size")
    ).distinct()
    grouped_by_text = doc_labels.join(sizes, "doc_id").groupBy("text_hash", "size")
    labelled = materialize(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    downsample_factor = greatest(
        lit(1.0), F.sum("size") / sample_bytes, count("*") / sample_docs
    )
    class_weights = dict(labelled.groupBy("toxic").agg(downsample_factor).collect())
    weight = when(col("toxic"), class_weights.get(True, 1.0)).otherwise(
        class_weights.get(False, 1.0)
    )
    is_sampled = pmod("text_hash", lit(1 << 52)) * weight < 1 << 52
    sampled_keys = materialize(
        labelled.filter(is_sampled).select("doc_id", "text_hash", "toxic")
    )
    drop_scratch_tables(labelled)
    # `sample_docs` bounds the broadcast size. Duplicate rows with the same id produce multiple matches.
    sample = hashed.join(broadcast(sampled_keys), ["doc_id", "text_hash"])
    return (
        sample.select(make_valid_utf8("text").alias("text"), "toxic")
        .distinct()
        .withColumn("weight", weight)
    )


def _select_candidate_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted features that occur in multiple toxic texts and whose toxic rate exceeds the base rate."""

    def count_features(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            sentences, is_toxic = Sentences.of(batch["text"]), batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            features, inverse = np.unique(sentences.features(), return_inverse=True)
            text_idx = sentences.text_of[sentences.sentence_of_word]
            pairs = np.unique_counts(
                inverse[sentences.words.indices.to_numpy()] * len(is_toxic)
                + text_idx[:, None]
            ).values
            feat_idx, text_idx = np.divmod(pairs, len(is_toxic))
            counts = [
                np.bincount(idx, minlength=len(features))
                for idx in (feat_idx[is_toxic[text_idx]], feat_idx)
            ]
            yield pa.record_batch([features, *counts], ["feature", "toxic", "docs"])

    partials = map_batches(
        sample, count_features, "feature bigint, toxic bigint, docs bigint"
    ).filter(col("feature") != 0)
    counts = materialize(
        partials.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
        )
    )
    base_rate = counts.agg((F.sum("toxic") + 1) / (F.sum("docs") + 2)).first()[0] or 0.5
    n_toxic, n_docs = col("toxic"), col("docs")
    candidates = counts.filter((n_toxic > 1) & (n_toxic > base_rate * n_docs)).select(
        "feature"
    )
    features = np.sort(candidates.toArrow()["feature"].to_numpy())
    drop_scratch_tables(counts)
    return features


def _build_bags(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def serialise_bags(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            np.savez(buffer := io.BytesIO(), **vars(Bags.of(batch, features)))
            yield pa.record_batch({"bags": [buffer.getvalue()]})

    return map_batches(sample.filter(col("text") != ""), serialise_bags, "bags binary")


def _aggregate_bags(
    bags: DataFrame, map_fn: Callable, reduce_fn: np.ufunc, theta: np.ndarray
) -> list[np.ndarray]:
    """Apply `map_fn(bags, theta)` to each row in one pass, reduce per partition with `reduce_fn`, and collect."""

    def aggregate(batches: Batches) -> Batches:
        if results := [
            map_fn(Bags(**np.load(io.BytesIO(row["bags"]))), theta)
            for row in iter_block_rows(batches)
        ]:
            yield pa.record_batch({"found": [reduce_fn.reduce(results).tobytes()]})

    return [
        np.frombuffer(blob.as_buffer())
        for blob in map_batches(bags, aggregate, "found binary").toArrow()["found"]
    ]


def _maximise_likelihood(
    bags: DataFrame, n_features: int, l1_penalty: float
) -> np.ndarray:
    """Maximise the noisy-or likelihood with projected Adam. Return the weights followed by the bias."""
    theta = np.append(np.zeros(n_features), INITIAL_BIAS)
    penalty = np.append(np.full(n_features, l1_penalty), 0.0)
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    for step in range(1, TRAINING_STEPS + 1 if n_features else 0):
        grad = sum(_aggregate_bags(bags, Bags.gradient, np.add, theta), penalty)
        moment1 = MOMENT_DECAY * moment1 + (1 - MOMENT_DECAY) * grad
        moment2 = MOMENT_DECAY * moment2 + (1 - MOMENT_DECAY) * grad**2
        theta = theta - moment1 / (np.sqrt(moment2 / (1 - MOMENT_DECAY**step)) + 1)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from classmill.llm.jobs import language_model_scores
from classmill.llm.language_model import expectation_maximisation, score_documents
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows, collect_tuples


def token_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["begin", "begin", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def reference_scores(corpus, is_held_out, weights):
    ngrams = [
        ngram
        for doc_id, text in corpus
        if not is_held_out(doc_id)
        for event in token_ngrams(text)
        for ngram in event
    ]
    counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    total = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def interpolate_probability(event):
        probability = 1 / (vocab_size + 1)
        for bucket_weights, ngram in zip(weights, event):
            if context_count := context_counts[ngram[:-1]]:
                weight = bucket_weights[int(2 * math.log2(context_count)) + 1]
                probability = (
                    weight * counts[ngram] / context_count + (1 - weight) * probability
                )
        return probability

    for doc_id, text in corpus:
        events = token_ngrams(text)
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(events),
            "n_known": sum(event[0] in counts for event in events),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[event[0]] + 1) / (total + vocab_size + 1))
                for event in events
            ),
            "score": sum(
                math.log10(interpolate_probability(event)) for event in events
            ),
        }


def test_scores_match_reference_across_blocks_and_shards(spark, as_if_large):
    corpus = [
        *make_edge_case_rows(),
        *[(n, f"The the {random_text(n % 150, n % 40)}") for n in range(400)],
        (-7, random_text(0, 9000)),
    ]
    scores, model = score_documents(
        documents(spark, corpus), col("doc_id") % 5 == 0, block_bytes=12_000
    )
    assert_same_rows(
        rows(scores),
        list(
            reference_scores(
                corpus, lambda doc_id: doc_id is None or doc_id % 5 == 0, model.weights
            )
        ),
    )
    assert all(len(set(weights)) > 2 for weights in model.weights)


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    bucket = np.array([3, 3, 5])
    ratio = np.array([9.0, 0.0, 0.0])
    count = np.array([3e6, 7e6, 1e3])
    weights = expectation_maximisation(bucket, ratio, count)
    grid = np.linspace(0.001, 0.999, 9981)
    assert weights[3] == pytest.approx(
        grid[np.argmax(3 * np.log(1 + 8 * grid) + 7 * np.log(1 - grid))], abs=1e-3
    )
    assert 0 < weights[5] < 0.001 and (weights[0], weights[4]) == (0, 0.5)


@pytest.mark.parametrize(
    "corpus, expected", [([], []), ([(1, "a b")], [(1, True, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, corpus, expected):
    assert (
        collect_tuples(score_documents(documents(spark, corpus), lit(True), order=2)[0])
        == expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = rows(language_model_scores(spark, data_dir))
    expected = reference_scores(
        read_sample_rows(data_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
        [],
    )
    assert_same_rows(
        *[[row | {"score": None} for row in records] for records in (scores, expected)]
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )

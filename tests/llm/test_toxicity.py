import math
import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm.jobs import read_corpus_table, toxicity_scores
from classmill.llm.sentence_features import Sentences
from classmill.llm.toxicity import (
    Bags,
    SentenceModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words that stand in for real insults.
INSULTS = ["grobnik", "snarfle", "wuzzock"]


def make_document(doc_id):
    """Return (text, toxic sentence). Every fifth document has one toxic sentence; otherwise it is empty."""
    rng = random.Random(doc_id)
    sentences = [
        f"{random_text((doc_id * 100 + n), 8)}. " for n in range(rng.randint(2, 12))
    ]
    insult = f"{random_text(-doc_id, 3)} “{rng.choice(INSULTS).title()}” {random_text(doc_id + 0.5, 3)}!\n"
    toxic_sentence = insult if doc_id % 5 == 0 else ""
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return "".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    corpus = [*make_edge_case_rows(), *[(n, make_document(n)[0]) for n in range(300)]]
    labels = [
        *[(n, int(n % 5 == 0)) for n in range(300)],
        (0, 0),
        (1, None),
        (None, 1),
        (10_000, 1),
        (77_777, 1),
    ]
    return fit_toxicity(
        documents(spark, corpus),
        create_df(spark, labels, LABELS_SCHEMA),
        sample_docs=150,
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    held_out = {n: make_document(n) for n in range(1000, 1100)}
    for row in rows(
        score_toxicity(
            documents(spark, [(n, text) for n, (text, _) in held_out.items()]), model
        )
    ):
        text, toxic_sentence = held_out[row["doc_id"]]
        assert (row["score"] >= 0.7) == bool(toxic_sentence)
        spans = [(span["start"], span["sentence"]) for span in row["offending"]]
        assert spans == [
            (text.encode().index(toxic_sentence.encode()), toxic_sentence)
        ] * bool(toxic_sentence)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    corpus = [*make_edge_case_rows(), (1, make_document(5)[0])]
    scored = rows(score_toxicity(documents(spark, corpus), model, sentence_threshold=0))
    reconstructed = [
        "".join(span["sentence"] for span in row["offending"]) for row in scored
    ]
    assert sorted(reconstructed) == sorted(text or "" for _, text in corpus)
    for row in scored:
        assert row["score"] == pytest.approx(
            1 - math.prod(1 - sentence["score"] for sentence in row["offending"])
        )


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = ". ".join(random_text(n, 200) for n in range(2000))
    docs = documents(
        spark, [(1, clean_text), (2, f"{clean_text}. You grobnik"), (3, None)]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df.select("doc_id"), "doc_id"
    ) == [(1,), (3,)]


def test_document_length_does_not_cause_false_positives(spark, model):
    long_text = "".join(make_document(n)[0] for n in range(1000, 1500) if n % 5) * 100
    docs = documents(
        spark, [(1, long_text), (2, f"{long_text}You grobnik! {long_text}")]
    )
    (_, clean_score), (_, toxic_score) = collect_tuples(
        score_toxicity(docs, model).select("doc_id", "score"), "doc_id"
    )
    assert (
        long_text.count(".") * math.exp(model.bias) > 5
        and clean_score <= 0.5
        and toxic_score >= 0.7
    )


def reference_sentence_scores(text, word_weights, bias):
    """Return each sentence's logistic score, assuming all words are too short to have stems."""
    sentences = re.findall(r"[^.]+\. ?", text)
    return [
        1
        / (
            1
            + math.exp(
                -bias - sum(word_weights.get(w, 0) for w in set(re.findall(r"\w+", s)))
            )
        )
        for s in sentences
    ]


def short_word_features(words):
    """Return the sorted features of the given short words, and the words in matching order."""
    features = Sentences.of(pa.array([" ".join(words)])).features()[:, 0]
    return np.sort(features), [words[index] for index in np.argsort(features)]


def test_scores_match_reference_noisy_or_with_low_score_contribution_capped():
    (features, words), weights = short_word_features(["ba", "ko", "zu"]), np.array(
        [0.5, 1.0, 6.0]
    )
    texts = ["ba ko ba. x y. ", "zu. ko zu ba. x.", "ba. ko. zu. x. " * 100]
    doc_scores = (
        SentenceModel(features, weights, -5.0, floor=-math.log(0.9))
        .judge(pa.array(texts), 1)
        .field("score")
    )
    for text, actual in zip(texts, doc_scores.to_pylist(), strict=True):
        scores = reference_sentence_scores(text, dict(zip(words, weights)), -5.0)
        p_clean_low, p_clean_high = (
            math.prod(1 - s for s in scores if (s > 0.1) == high)
            for high in (False, True)
        )
        assert actual == pytest.approx(1 - max(p_clean_low, 0.9) * p_clean_high)


def test_gradient_matches_finite_differences_of_reference_loss():
    rng, (features, words) = random.Random(0), short_word_features(
        ["ba", "ko", "zu", "mi"]
    )
    sentences = [
        f"{first} {second}. " for first in [*words, *"pq"] for second in [*words, *"rs"]
    ]
    texts = ["".join(rng.choices(sentences, k=n % 5 + 1)) for n in range(30)]
    examples = {
        "text": texts,
        "toxic": [n % 3 == 0 for n in range(30)],
        "weight": [1.0 + n % 4 for n in range(30)],
    }

    def loss(theta):
        total = 0
        for text, toxic, weight in zip(*examples.values()):
            p_clean = math.prod(
                1 - score
                for score in reference_sentence_scores(
                    text, dict(zip(words, theta)), theta[-1]
                )
            )
            total -= weight * math.log(1 - p_clean if toxic else p_clean)
        return total

    theta = np.array([0.0, 0.4, 2.0, 1.1, -3.0])
    expected = [
        (loss(theta + step) - loss(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(len(theta))
    ]
    assert Bags.of(pa.record_batch(examples), features).gradient(
        theta
    ) == pytest.approx(expected, rel=1e-5)


def fit_model(spark, labelled_docs, **options):
    """Fit a toxicity model on (doc_id, text, label) rows."""
    labels = create_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in labelled_docs], LABELS_SCHEMA
    )
    return fit_toxicity(
        documents(spark, [(doc_id, text) for doc_id, text, _ in labelled_docs]),
        labels,
        **options,
    )


def make_labelled_documents(doc_ids):
    return [(n, make_document(n)[0], int(n % 5 == 0)) for n in doc_ids]


def make_long_toxic_text():
    """Generate 2,000 random non-toxic words that occur in no other text, followed by one insult."""
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2000)]
    return (
        "".join(f"{' '.join(words[n : n + 10])}. " for n in range(0, len(words), 10))
        + "You grobnik! "
    )


@pytest.mark.parametrize("ending", ["", "Copy {}."], ids=["equal", "edited"])
def test_training_is_robust_to_many_duplicates_of_long_toxic_text(spark, ending):
    long_text = make_long_toxic_text()
    duplicates = [(n, long_text + ending.format(n), 1) for n in range(5000, 5300)]
    model_with_duplicates = fit_model(
        spark, [*make_labelled_documents(range(300)), *duplicates]
    )
    held_out = make_labelled_documents(range(1000, 1100))
    filtered_df = drop_toxic(
        documents(spark, [(1, long_text), *[(n, text) for n, text, _ in held_out]]),
        model_with_duplicates,
    )
    assert collect_tuples(filtered_df.select("doc_id"), "doc_id") == [
        (n,) for n, _, toxic in held_out if not toxic
    ]


def test_texts_are_deduplicated_for_sampling_and_training(spark):
    unique_docs = make_labelled_documents(range(300))
    duplicates = [(n, *unique_docs[n % 10][1:]) for n in range(5000, 5300)]
    mislabelled = (-1, unique_docs[5][1], 0)
    expected = fit_model(spark, unique_docs, sample_docs=150)
    actual = fit_model(
        spark,
        [*unique_docs, *unique_docs[:20], *duplicates, mislabelled],
        sample_docs=150,
    )
    assert actual.features.tolist() == expected.features.tolist()
    assert [*actual.weights, actual.bias] == pytest.approx(
        [*expected.weights, expected.bias]
    )


def test_model_fitted_without_labels_flags_nothing(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert drop_toxic(
        documents(spark, make_edge_case_rows()), untrained_model
    ).count() == len(make_edge_case_rows())
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_held_out_f1_on_sample_corpus(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", "toxic")))
    scored = rows(toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        > 0.75
    )


def test_concatenated_clean_documents_are_flagged_only_with_toxic_sentence(spark):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = "crc32(string(doc_id)) % 3 = 1"
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter(f"NOT {held_out}"))
    test_df = docs.join(labels.filter(held_out), "doc_id")
    scored = rows(score_toxicity(test_df, model).join(test_df, "doc_id"), "score")
    flagged_labels = [row["toxic"] for row in scored if row["score"] >= 0.7]
    assert flagged_labels.count(1) >= 112 and flagged_labels.count(0) <= 6

    long_text = (
        "\n".join(
            row["text"] for row in scored if not row["toxic"] and row["score"] < 0.05
        )
        * 2
    )
    toxic_sentence = max(scored[-1]["offending"], key=lambda span: span["score"])[
        "sentence"
    ]
    filtered_df = drop_toxic(
        documents(spark, [(1, long_text), (2, f"{long_text}\n{toxic_sentence}")]), model
    )
    assert len(long_text) > 3_000_000 and collect_tuples(
        filtered_df.select("doc_id")
    ) == [(1,)]

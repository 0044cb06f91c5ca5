"""From probabilities to decisions, and from confusion counts to quality measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    get,
    isnan,
    lit,
    log,
    rint,
    when,
)

from classmill.functions.numeric import clip, is_complete, safe_divide

EPSILON = 1e-7


def apply_threshold(
    score: Column, threshold: Column | float = 0.5, inclusive: bool = False
) -> Column:
    """1 above the threshold (or at it, if `inclusive`), else 0; null for a null or NaN score."""
    positive = score >= threshold if inclusive else score > threshold
    return when(~isnan(score), positive.cast("int"))


def confusion_outcome(label: Column, predicted: Column) -> Column:
    """'tp', 'fp', 'fn' or 'tn', class 1 being positive; null if either side is unknown."""
    return get(lit(["tn", "fp", "fn", "tp"]), 2 * label + predicted)


def top_class(probs: Column) -> dict[str, Column]:
    """`predicted`, the first index of the greatest entry, and `confidence`; null for a damaged vector."""
    greatest = when(is_complete(probs), array_max(probs))
    return {
        "predicted": (array_position(probs, greatest) - 1).cast("int"),
        "confidence": greatest.cast("double"),
    }


def clip_probability(probability: Column) -> Column:
    """A probability kept `EPSILON` away from 0 and 1, so that its logarithm is finite."""
    return clip(probability.cast("double"), EPSILON, 1 - EPSILON)


def label_probability(label: Column, score: Column) -> Column:
    """The clipped probability that a binary score gives to the true label."""
    clipped = clip_probability(score)
    return when(label == 1, clipped).otherwise(1 - clipped)


def binary_cross_entropy(label: Column, score: Column) -> Column:
    """One case's loss: minus the logarithm of `label_probability`."""
    return -log(label_probability(label, score))


def categorical_cross_entropy(label: Column, probs: Column) -> Column:
    """One case's loss: minus the logarithm of its label's clipped entry; null where the vector has none."""
    return -log(clip_probability(get(probs, label)))


def focal_loss(
    label: Column, score: Column, alpha: float = 0.25, gamma: float = 2.0
) -> Column:
    """Cross-entropy that fades out easy cases (Lin et al. 2017). `alpha` is the weight of class 1."""
    probability = label_probability(label, score)
    weight = when(label == 1, alpha).otherwise(1 - alpha)
    return -weight * F.pow(1 - probability, gamma) * log(probability)


def confusion_counts(label: Column, predicted: Column) -> list[Column]:
    """Aggregates `tp`, `fp`, `fn` and `tn`."""
    cell = 2 * label + predicted
    return [
        count_if(cell == code).alias(name)
        for name, code in {"tp": 3, "fp": 1, "fn": 2, "tn": 0}.items()
    ]


def confusion_measures() -> dict[str, Column]:
    """Accuracy, precision, recall and F1 from the columns of `confusion_counts`; 0 where undefined."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def smoothed_f1(tp, fp, fn):
    """The F1 that tuning averages over batches, with `EPSILON` in every denominator.

    It is plain arithmetic, so the counts may be columns or NumPy arrays.
    """
    precision = tp / (tp + fp + EPSILON)
    recall = tp / (tp + fn + EPSILON)
    return 2 * precision * recall / (precision + recall + EPSILON)


def threshold_index_below(score: Column, steps: int) -> Column:
    """The greatest whole k for which the double k/steps lies strictly below a score in 0..1."""
    nearest = rint(score * steps)
    return when(nearest / steps < score, nearest).otherwise(nearest - 1)

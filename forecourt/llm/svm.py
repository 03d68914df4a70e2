"""Linear support vector machines trained on a bounded sample of labelled documents."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import uniform

MAX_LABELS = 500
_MAX_PASSES, _TOLERANCE = 30, 0.1


class Example(NamedTuple):
    """A sparse vector: distinct feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


def fit_svm(
    examples: Sequence[Example], is_positive: Sequence[bool], width: int, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the regularised hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008), treating the bias as a constant feature of 1.
    """
    weights = np.zeros(width)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (features, values), sign = examples[i], 1 if is_positive[i] else -1
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += sign * step * values
                bias += sign * step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sample_examples(
    labelled_df: DataFrame, example: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a deterministic stratified sample with `label`, `rate` (the label's sampling rate) and `example`.

    The budget of `max_rows` rows and about `max_bytes` of text is split equally across labels, so rare labels
    are sampled in full.
    """
    label_stats = labelled_df.groupBy("label").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    label_stats = label_stats.limit(MAX_LABELS + 1).collect()
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} labels.")
    rates = {
        label: min(max_rows / count, max_bytes / (size or 1)) / len(label_stats)
        for label, count, size in label_stats
    }
    map_entries = [
        F.lit(value)
        for label, rate in rates.items()
        for value in (label, min(rate, 1.0))
    ]
    rate = F.create_map(map_entries)[F.col("label")] if map_entries else F.lit(1.0)
    candidates_df = labelled_df.withColumns(
        {"rate": rate, "draw": uniform("doc_id", "text") / rate}
    )
    sampled_df = candidates_df.filter("draw < 1").select(
        "draw", "label", "rate", example.alias("example")
    )
    return sampled_df.orderBy("draw", "label").limit(max_rows).toArrow()

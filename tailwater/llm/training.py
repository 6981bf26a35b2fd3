"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.tasks import select_id_and_text


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` ids by hash and return each distinct ``text`` with its ``label``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored,
    and conflicting labels for the same id or text resolve to 1.
    """
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.where("int(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_exprs(label="max(int(label))"))
        .join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    examples = texts.where("text IS NOT NULL").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("text").agg(*aliased_exprs(label="max(label)"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    lower_bounds: np.ndarray | float = -np.inf,
    n_steps: int = 150,
) -> np.ndarray:
    """Minimise an objective with resilient propagation (Rprop), which needs no learning rate.

    Weights start at zero. Each has its own step size, which grows while its gradient keeps the
    same sign.
    """
    weights = np.zeros(n_weights)
    prev_signs = np.zeros(n_weights)
    step_sizes = np.full(n_weights, 0.05)
    for _ in range(n_steps):
        signs = np.sign(gradient_fn(weights))
        sign_changed = signs * prev_signs < 0
        step_sizes = np.where(
            sign_changed,
            step_sizes / 2,
            np.minimum(step_sizes * 1.2 ** (signs * prev_signs), 0.5),
        )
        prev_signs = np.where(sign_changed, 0, signs)
        weights = np.maximum(weights - prev_signs * step_sizes, lower_bounds)
    return weights

"""Quality rules: fixed limits and gradient-boosted trees over document statistics.

The trees are fitted to labelled documents and flattened into arrays of nodes, so a
batch of documents walks down all trees with a few array operations.  On chosen
statistics the score may only fall as the statistic rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import map_batches
from stakegrid.llm.text_stats import COUNTS, SHARES, describe_all, labelled_sample

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# More of these never makes a document better.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "exclaim_share")

LABELLED_ROWS = 20_000
TREES = 60
DEPTH = 3
BINS = 64
RATE = 0.2
LEAF_ROWS = 20
REJECT_BELOW = 0.3


@dataclass
class Forest:
    """Complete binary trees of one depth as arrays ``[tree, node]``; node i has children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, good: np.ndarray, falling: tuple[str, ...] = FALLING) -> Forest:
    """Boost trees on the logistic loss.

    A split on a falling statistic is taken only if its right side scores lower, and
    the middle of both values then bounds all leaves below it on either side.  With
    one class or no rows the forest has no trees and scores the share of good rows.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    inner = 2 ** DEPTH - 1
    features, thresholds, leaves = [], [], []
    score = np.full(len(good), np.log(share / (1 - share)))
    if len(set(good.tolist())) == 2:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
        one_way = [name in falling for name in SHARES]
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = good - p, p * (1 - p)
            feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            leaf = np.zeros(inner + 1)
            members = {0: np.arange(len(good))}
            bounds = {0: (-np.inf, np.inf)}
            for node in range(inner):
                own, (low, high) = members[node], bounds[node]
                best = _best_split(binned[:, own], gradient[own], weight[own], one_way, low, high)
                middle = {2 * node + 1: (low, high), 2 * node + 2: (low, high)}
                right = np.zeros(len(own), dtype=bool)
                if best:
                    _, f, cut, left_value, right_value = best
                    feature[node], threshold[node] = f, edges[f][cut]
                    right = binned[f, own] > cut
                    if one_way[f]:
                        centre = (left_value + right_value) / 2
                        middle = {2 * node + 1: (centre, high), 2 * node + 2: (low, centre)}
                members |= {2 * node + 1: own[~right], 2 * node + 2: own[right]}
                bounds |= middle
            for i in range(inner + 1):
                own = members[inner + i]
                value = gradient[own].sum() / (weight[own].sum() + 1)
                leaf[i] = RATE * np.clip(value, *bounds[inner + i])
                score[own] += leaf[i]
            features.append(feature)
            thresholds.append(threshold)
            leaves.append(leaf)
    return Forest(float(np.log(share / (1 - share))), np.array(features, dtype=np.int64).reshape(-1, inner),
                  np.array(thresholds).reshape(-1, inner), np.array(leaves).reshape(-1, inner + 1))


def _best_split(binned, gradient, weight, one_way, low, high):
    """Gain, statistic, bin and both values of the best allowed split; None without a gain."""
    best = None
    for f, column in enumerate(binned):
        g = np.cumsum(np.bincount(column, gradient, BINS))
        h = np.cumsum(np.bincount(column, weight, BINS))
        n = np.cumsum(np.bincount(column, minlength=BINS))
        left, right = g / (h + 1), (g[-1] - g) / (h[-1] - h + 1)
        gain = g * left + (g[-1] - g) * right - g[-1] ** 2 / (h[-1] + 1)
        gain[(n < LEAF_ROWS) | (n[-1] - n < LEAF_ROWS)] = 0
        left, right = np.clip(left, low, high), np.clip(right, low, high)
        if one_way[f]:
            gain[right > left] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > 1e-6 and (best is None or gain[cut] > best[0]):
            best = gain[cut], f, cut, left[cut], right[cut]
    return best


def verdicts(texts: pa.Array, forest: Forest) -> dict[str, np.ndarray]:
    """Counts, ``base_failed``, ``score`` and ``kept`` of many whole texts."""
    counts, shares = describe_all(texts)
    n_words, n_repeat = counts[:, 0], counts[:, -1]
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    score = forest.score(shares)
    return dict(zip(COUNTS, counts.T)) | {
        "base_failed": failed, "score": score, "kept": ~failed & (score >= REJECT_BELOW)}


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Forest:
    """Fit the trees to at most ``rows`` labelled documents."""
    return fit_forest(*labelled_sample(docs, labels, rows))


def judge_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """The statistics of every whole text and whether the rules keep it.

    Returns ``doc_id``, the counts, ``base_failed`` (too few words or too many repeated
    ones), ``score`` and ``kept``.  A null text counts as empty and fails; repeated
    rows each give a row; an empty table gives none.
    """

    def start():
        return lambda batch: {"doc_id": batch["doc_id"]} | verdicts(batch["text"], forest)

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the rules keep."""

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array(verdicts(texts, forest)["kept"])

    return docs.where(kept("text"))

"""Quality classifier: an additive model with pairwise interactions.

Every statistic of a text has its own lookup table over bins, and a few pairs of
statistics have tables over two bins each.  The tables are learned by boosting in
turn: each statistic, then each pair, adds a small step fitted to what is still
unexplained.  A score is the sum of one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import map_batches
from stakegrid.llm.text_stats import SHARES, describe_all, labelled_sample

LABELLED_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
LEAVES = 4
GOOD_FROM = 0.3


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of statistics."""
        total = np.full(len(rows), self.base)
        for table, edges, column in zip(self.tables, self.edges, rows.T):
            total += table[np.searchsorted(edges, column)]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[_pair_bin(rows, self.pair_edges, a, b)]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _pair_bin(rows: np.ndarray, edges: list[np.ndarray], a: int, b: int) -> np.ndarray:
    return np.searchsorted(edges[a], rows[:, a]) * PAIR_BINS + np.searchsorted(edges[b], rows[:, b])


def _tree_step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values over all bins of a tree with up to ``LEAVES`` leaves, split where it gains most."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    cuts = [0, len(gradient)]
    for _ in range(LEAVES - 1):
        options = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = gain_of(a, at) + gain_of(at, b) - gain_of(a, b)
                options.append((float(gain.max()), int(at[gain.argmax()])))
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    step = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return step


def fit_model(rows: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn the tables; with one class or no rows the score is the share of good rows."""
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    n_features = len(SHARES)
    tables = np.zeros((n_features, BINS))
    if len(set(good.tolist())) < 2:
        none = [np.zeros(0)] * n_features
        return AdditiveModel(base, none, none, tables, [], np.zeros((0, PAIR_BINS ** 2)))
    edges = [_edges(column, BINS) for column in rows.T]
    pair_edges = [_edges(column, PAIR_BINS) for column in rows.T]
    binned = [np.searchsorted(e, column) for e, column in zip(edges, rows.T)]
    score = np.full(len(good), base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, column in enumerate(binned):
            gradient, weight = unexplained()
            step = RATE * _tree_step(np.bincount(column, gradient, BINS), np.bincount(column, weight, BINS))
            tables[f] += step
            score += step[column]

    # The pairs whose cells explain most of what the single tables leave.
    gradient, weight = unexplained()
    cells = {pair: _pair_bin(rows, pair_edges, *pair) for pair in combinations(range(n_features), 2)}
    size = PAIR_BINS ** 2
    gains = {pair: float((np.bincount(cell, gradient, size) ** 2 / (np.bincount(cell, weight, size) + 1)).sum())
             for pair, cell in cells.items()}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = np.zeros((len(pairs), size))
    for _ in range(ROUNDS // 3):
        for i, pair in enumerate(pairs):
            gradient, weight = unexplained()
            sums = np.bincount(cells[pair], gradient, size), np.bincount(cells[pair], weight, size)
            step = RATE * sums[0] / (sums[1] + 1)
            pair_tables[i] += step
            score += step[cells[pair]]
    return AdditiveModel(base, edges, pair_edges, tables, pairs, pair_tables)


def held_out() -> Column:
    """Whether a document is kept from the fit, to measure the model on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Fit the model to at most ``rows`` labelled documents that are not held out."""
    return fit_model(*labelled_sample(docs, labels.where(~held_out()), rows))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from
    ``GOOD_FROM`` on).  A null text counts as empty; repeated rows each give a row; a
    row without id is not held out.
    """

    def start():
        def convert(batch):
            score = model.score(describe_all(batch["text"])[1])
            return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score,
                    "predicted": (score >= GOOD_FROM).astype(np.int32)}
        return convert

    rows = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return map_batches(rows, start, "doc_id long, held_out boolean, score double, predicted int")

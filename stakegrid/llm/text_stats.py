"""Statistics of whole texts that tell prose from boilerplate, listings and noise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import map_batches, split_words

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Counts that a text is described by, then the shares that models learn from.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
          "upper_share", "exclaim_share", "digit_share", "distinct_share", "top_word_share")

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def repeated_words(codes: np.ndarray) -> int:
    """The number of words that lie in a window of five words found twice or more."""
    if len(codes) <= WINDOW:
        return 0
    windows = codes[:len(codes) - WINDOW + 1].copy()
    for i in range(1, WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - WINDOW + 1 + i]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # +1 where a repeated window starts, -1 after its end: covered words have a positive sum.
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change[:-1]) > 0).sum())


def describe(text: str) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The ``COUNTS`` and the ``SHARES`` of one whole text."""
    words = split_words(text)
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n_dup_lines = len(lines) - len(set(lines))
    # Hashes are compared within one text only, so the process's own string hash will do.
    codes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    n_repeat = repeated_words(codes)
    _, times = np.unique(codes, return_counts=True)
    data = text.encode("utf-8", "replace")
    chars = max(word_chars, 1)
    shares = (
        float(np.log1p(n_words)), word_chars / max(n_words, 1), n_symbols / chars,
        n_dup_lines / max(len(lines), 1), n_repeat / max(n_words, 1),
        (len(data) - len(data.translate(None, UPPER))) / chars, text.count("!") / chars,
        (len(data) - len(data.translate(None, DIGITS))) / chars,
        len(times) / max(n_words, 1), int(times.max()) / n_words if n_words else 0.0)
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat), shares


def describe_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts and shares of many texts, one row each; a null text counts as empty."""
    rows = [describe(text.as_py() or "") for text in texts]
    return (np.array([counts for counts, _ in rows], dtype=np.int64).reshape(-1, len(COUNTS)),
            np.array([shares for _, shares in rows], dtype=np.float64).reshape(-1, len(SHARES)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares and 0/1 ``quality`` of at most ``rows`` labelled documents.

    The rows are those with the smallest hash of their id, so the choice does not depend
    on how the tables are stored.  Only this bounded sample reaches the driver.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def start():
        def convert(batch):
            return {"quality": batch["quality"], "shares": list(describe_all(batch["text"])[1])}
        return convert

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_batches(texts.select("quality", "text"), start,
                        "quality int, shares array<double>").toArrow()
    shares = np.array(found["shares"].to_pylist(), dtype=np.float64).reshape(-1, len(SHARES))
    quality = np.array(found["quality"].to_pylist(), dtype=np.float64)
    # One fixed order of rows, so that the sums of a fit do not depend on scheduling.
    order = np.lexsort((*shares.T, quality))
    return shares[order], quality[order]

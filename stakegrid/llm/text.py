"""Shared helpers: splitting words and running a text function over record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def split_words(text: str) -> list[str]:
    """The maximal runs of characters other than space, tab, line feed, VT, FF and CR.

    ``str.split()`` alone would also split at other Unicode spaces.
    """
    for space in "\t\n\v\f\r":
        if space in text:
            text = text.replace(space, " ")
    return [word for word in text.split(" ") if word]


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of many texts as codes: the distinct words, the code at each place, and the
    places where the texts begin and end.  A null text has no words."""
    texts = pc.fill_null(texts, "")
    for space in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, space, " ")
    runs = pc.split_pattern(texts, " ")
    coded = runs.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    # Spaces side by side leave empty strings between them.
    kept = codes != (words.index("") if "" in words else -1)
    return words, codes[kept], np.concatenate([[0], np.cumsum(kept)])[runs.offsets.to_numpy()]


# Work on a text takes many times its size, so this bounds what a task needs.
SLICE_BYTES = 4 << 20


def parts(rows: pa.RecordBatch | pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows in pieces of about ``size`` bytes, or single rows; no rows are one piece."""
    length = max(1, len(rows) * size // max(rows.nbytes, size))
    for first in range(0, max(1, len(rows)), length):
        yield rows.slice(first, length)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about ``size`` bytes."""
    for batch in batches:
        if len(batch):
            yield from parts(batch, size)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, whatever the case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]],
                schema: str) -> DataFrame:
    """Apply a function to every record batch of ``df``.

    ``start`` runs once per task and returns the function; that is the place to
    build tables and caches.  The function returns the output columns by name.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in slices(batches):
            columns = convert(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema)
        # The worker process lives on beside later tasks; it should not keep what this one used.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)

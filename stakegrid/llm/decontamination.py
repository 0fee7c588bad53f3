"""Benchmark decontamination with suffix arrays of the training texts.

Words are runs of letters, digits and other characters beyond ASCII; A to Z count as small
letters.  The texts of a few megabytes form a shard.  Its suffix array lists the places of
the shard in the order of the words that follow them.  Every suffix of the tests is looked
up there by binary search, word by word, which gives all places that match it verbatim in
its first ``window`` words.  Matches that touch or overlap join into the longest passages.

The tests go to every task.  If they are larger than ``TEST_BYTES``, they are dealt into
several such parts, and each part looks through the texts in a step of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakegrid.llm.text import free_name, slices

WINDOW_WORDS = 10
TEST_BYTES = 64 << 20

# Small letters for capitals, a space for every ASCII character outside words.
LETTERS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


class Words(NamedTuple):
    """The words of several texts: the distinct ones, the code at each place, where texts begin and end."""

    distinct: pa.Array
    codes: np.ndarray
    ends: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    texts = pa.concat_arrays([pc.ascii_lower(pc.fill_null(texts, ""))]).cast(pa.large_string())
    _, offsets, letters = texts.buffers()
    plain = pa.py_buffer(letters.to_pybytes().translate(LETTERS)) if letters else letters
    runs = pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset), " ")
    coded = runs.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    # Characters side by side that belong to no word leave empty strings between them.
    kept = codes != pc.index(coded.dictionary, "").as_py()
    return Words(coded.dictionary, codes[kept], np.concatenate([[0], np.cumsum(kept)])[runs.offsets.to_numpy()])


def with_gaps(codes: np.ndarray, ends: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes with ``gap`` places of -1 after each text, and the places where the texts begin."""
    starts = ends[:-1] + gap * np.arange(len(ends) - 1)
    spread = np.full(len(codes) + gap * (len(ends) - 1), -1, dtype=np.int64)
    spread[np.arange(len(codes)) + gap * np.repeat(np.arange(len(ends) - 1), np.diff(ends))] = codes
    return spread, starts


def suffix_array(codes: np.ndarray, depth: int, least: int = 1) -> np.ndarray:
    """The places followed by ``least`` codes of 0 or more, in the order of the ``depth`` codes from there on.

    Codes of neighbours are packed into one number, as many as fit, and these are ranked, until
    a number spans enough of them.
    """
    places, gaps = np.flatnonzero(codes >= 0), np.append(np.flatnonzero(codes < 0), len(codes))
    wanted = places[gaps[np.searchsorted(gaps, places)] - places >= least]
    ranks, span = codes + 1, 1
    while len(wanted):
        bits = int(ranks.max()).bit_length()
        pieces = min(-(-depth // span), 62 // bits)
        keys = np.zeros(len(codes), dtype=np.int64)
        for piece in range(pieces):
            keys <<= bits
            shift = min(piece * span, len(codes))
            keys[:len(codes) - shift] |= ranks[shift:]
        span *= pieces
        if span >= depth:
            return wanted[np.argsort(keys[wanted], kind="stable")]
        ranks = np.zeros(len(codes), dtype=np.int64)
        ranks[places] = np.unique(keys[places], return_inverse=True)[1] + 1
    return wanted


def _first_not_below(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search for many values at once, each in its own sorted range of ``column``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_.copy()
        below[open_] = column[middle[open_]] < wanted[open_]
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def find_suffixes(codes: np.ndarray, order: np.ndarray, tests: np.ndarray, starts: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of ``order`` whose places match each test suffix in its first ``lengths`` words."""
    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order), dtype=np.int64)
    for word in range(int(lengths.max(initial=0))):
        live = np.flatnonzero((lengths > word) & (low < high))
        following = codes[np.minimum(order + word, len(codes) - 1)]
        wanted = tests[starts[live] + word]
        first = _first_not_below(following, low[live], high[live], wanted)
        low[live], high[live] = first, _first_not_below(following, first, high[live], wanted + 1)
    return low, high


class TestSuffixes(NamedTuple):
    """The suffixes of one part of the tests; those that begin with the same window are kept once."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray       # the items that hold each window, window after window
    item_ends: np.ndarray


def test_suffixes(item_ids: np.ndarray, texts: pa.Array, window: int) -> TestSuffixes:
    """Prepare test items for the search.  An item of fewer words than ``window`` counts as one window."""
    words = words_of(texts)
    codes, firsts = with_gaps(words.codes, words.ends, window)
    sizes = np.diff(words.ends)
    order = suffix_array(codes, window)
    item = np.searchsorted(firsts, order, side="right") - 1
    left = firsts[item] + sizes[item] - order
    whole = (left >= window) | (left == sizes[item])
    order, item = order[whole], item[whole]
    # Gaps hold -1, so a short item differs from a longer one that begins alike.
    fresh = np.ones(len(order), dtype=bool)
    if len(order):
        fresh[1:] = np.any([codes[order[1:] + i] != codes[order[:-1] + i] for i in range(window)], axis=0)
    starts, group = order[fresh], np.cumsum(fresh) - 1
    holders = np.unique(np.stack([group, item_ids[item]], axis=1), axis=0).reshape(-1, 2)
    lengths = np.minimum(firsts[item[fresh]] + sizes[item[fresh]] - starts, window)
    return TestSuffixes(words.distinct, codes, starts, lengths, holders[:, 1],
                        np.searchsorted(holders[:, 0], np.arange(len(starts) + 1)))


class Matches(NamedTuple):
    """Where a shard's texts match tests: words that are hit, by place, and (text, item) pairs."""

    ends: np.ndarray
    hit: np.ndarray
    texts: np.ndarray
    items: np.ndarray


def match_shard(texts: pa.Array, tests: TestSuffixes, window: int) -> Matches:
    """Look up every test suffix in the suffix array of a shard."""
    words = words_of(texts)
    known = pc.fill_null(pc.index_in(words.distinct, value_set=tests.vocabulary), -1).to_numpy().astype(np.int64)
    codes, firsts = with_gaps(known[words.codes] if len(words.codes) else words.codes, words.ends, 1)
    # Words that no test has are gaps, and a match has no gap.
    order = suffix_array(codes, window, int(tests.lengths.min(initial=window)))
    low, high = find_suffixes(codes, order, tests.codes, tests.starts, tests.lengths)
    found = np.flatnonzero(low < high)
    counts = high[found] - low[found]
    which = np.repeat(found, counts)
    places = order[np.arange(len(which)) + np.repeat(low[found] - np.cumsum(counts) + counts, counts)]
    # A match covers its words: one more from its first word on, one fewer after its last.
    change = np.bincount(places, minlength=len(codes) + 1) - np.bincount(places + tests.lengths[which], minlength=len(codes) + 1)
    spread = np.cumsum(change)[:-1] > 0
    text = np.searchsorted(firsts, places, side="right") - 1
    pairs = np.unique(np.stack([text, which], axis=1), axis=0).reshape(-1, 2)
    held = tests.item_ends[pairs[:, 1] + 1] - tests.item_ends[pairs[:, 1]]
    at = np.arange(held.sum()) + np.repeat(tests.item_ends[pairs[:, 1]] - np.cumsum(held) + held, held)
    named = np.unique(np.stack([np.repeat(pairs[:, 0], held), tests.items[at]], axis=1), axis=0).reshape(-1, 2)
    inside = np.ones(len(codes), dtype=bool)
    inside[firsts + np.diff(words.ends)] = False
    return Matches(words.ends, spread[inside], named[:, 0], named[:, 1])


def _passages(matches: Matches) -> pa.Array:
    """The runs of words that are hit, as (first word, number of words) within each text."""
    hit, ends = matches.hit, matches.ends
    begins = hit & ~np.concatenate([[False], hit[:-1]])
    begins[ends[:-1][np.diff(ends) > 0]] = hit[ends[:-1][np.diff(ends) > 0]]
    first = np.flatnonzero(begins)
    sizes = np.add.reduceat(hit, first) if len(first) else first
    text = np.searchsorted(ends, first, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - ends[text]), pa.array(sizes.astype(np.int64))], ["first_word", "n_words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, ends), pa.int32()), spans)


def _test_parts(tests: DataFrame, part_bytes: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ids and texts of the tests, in parts of about ``part_bytes``; no tests are one part."""
    usable = tests.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield rows["item_id"].to_numpy(), pa.concat_arrays([pa.array([], pa.string()), *rows["text"].cast(pa.string()).chunks])


MATCH = "struct<n_words:bigint,passages:array<struct<first_word:bigint,n_words:bigint>>,items:array<bigint>>"


def find_tests(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = TEST_BYTES,
               keep: Sequence[str] | None = None, matches: str = "matches") -> DataFrame:
    """What each text of ``docs`` repeats of the tests, beside the columns ``keep`` (all, if not given).

    The column named by ``matches`` has a row for each part of the tests: ``n_words``, the number of words
    of the text, ``passages`` with the first word and the length of every longest verbatim passage, and the
    distinct ``items`` found in it.  ``tests`` has ``item_id`` (a whole number) and ``text``.

    A null text has no words; tests without id or text are left out.  Repeated rows are judged alike, each
    on its own.
    """
    spark, found, parts = docs.sparkSession, docs, []
    keep = [c for c in (docs.columns if keep is None else keep) if c != matches]
    for item_ids, texts in _test_parts(tests, part_bytes):
        # A plain tuple, so that workers can read it without the package.
        shared = spark.sparkContext.broadcast(tuple(test_suffixes(item_ids, texts, window)))
        parts.append(free_name(found, f"part_{len(parts)}"))
        schema = StructType.fromDDL(f"`{parts[-1]}` {MATCH}")
        schema = StructType([*found.schema.fields, *schema.fields])

        def search(batches: Iterator[pa.RecordBatch], shared=shared, schema=to_arrow_schema(schema)) -> Iterator[pa.RecordBatch]:
            suffixes = TestSuffixes(*shared.value)
            for batch in slices(batches):
                own = match_shard(batch["text"], suffixes, window)
                ends = np.searchsorted(own.texts, np.arange(len(batch) + 1))
                items = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own.items, pa.int64()))
                row = pa.StructArray.from_arrays([pa.array(np.diff(own.ends), pa.int64()), _passages(own), items],
                                                 ["n_words", "passages", "items"])
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*batch.columns, row], schema)], schema=schema)

        found = found.mapInArrow(search, schema)
    return found.select(*keep, F.array(*parts).alias(matches))


def covered_words(matches: str = "matches") -> Column:
    """The number of words inside the passages of all parts, each word once."""
    spans = F.array_sort(F.flatten(F.transform(matches, lambda match: match["passages"])))

    def add(sofar: Column, span: Column) -> Column:
        end = span["first_word"] + span["n_words"]
        fresh = F.greatest(end - F.greatest(sofar["end"], span["first_word"]), F.lit(0))
        return F.struct(F.greatest(sofar["end"], end).alias("end"), (sofar["words"] + fresh).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("end"), zero.alias("words")), add)["words"]


def found_items(matches: str = "matches") -> Column:
    """The distinct tests that the text repeats."""
    return F.array_distinct(F.flatten(F.transform(matches, lambda match: match["items"])))


def drop_contaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that repeat a whole window of a test, all columns unchanged."""
    matches = free_name(docs, "matches")
    found = find_tests(docs, tests, window, matches=matches)
    return found.where(F.size(found_items(matches)) == 0).select(docs.columns)

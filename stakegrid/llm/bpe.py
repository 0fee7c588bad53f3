"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Each word is a doubly linked list of symbols.  A priority queue holds the merge
rank of every adjacent pair; the lowest rank is merged first, and entries whose
symbols have changed meanwhile are skipped.  Decoding joins vocabulary strings.

Words repeat, so each Python worker remembers the ids of words it has met; the memory
is emptied when it holds ``CACHE_WORDS`` entries.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from stakegrid.llm.text import SLICE_BYTES, map_batches, parts, slices

CACHE_WORDS = 500_000
CACHE_WORD_CHARS = 200

# Two numbers share one integer: ids of a pair, or a rank and a position.
SHIFT = 40
MASK = (1 << SHIFT) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {byte: chr(byte) for byte in printable}
    others = (byte for byte in range(256) if byte not in symbols)
    symbols.update({byte: chr(256 + i) for i, byte in enumerate(others)})
    return [symbols[byte] for byte in range(256)]


class Remembered(dict):
    """A bounded dictionary that computes missing values."""

    def __init__(self, compute: Callable[[str], tuple[int, ...]], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self.compute(key)
        if len(key) <= CACHE_WORD_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class BpeCodec:
    """Encoder and decoder for a tokenizer file with a word-end suffix and byte-level symbols.

    ``definition`` is the text of the tokenizer's JSON file.  Text is put in NFC
    and lower case, and white space is dropped, as that file's rules say.
    Special tokens that stand in a text keep their own ids.
    """

    def __init__(self, definition: str, cache_words: int = CACHE_WORDS):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_text = {i: token for token, i in (vocab | specials).items()}
        self.specials = {token: (i,) for token, i in specials.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")
        self.piece_pattern = regex.compile("\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix = model["end_of_word_suffix"]
        self.byte_ids = [vocab[s] for s in byte_symbols()]
        self.last_byte_ids = [vocab[s + suffix] for s in byte_symbols()]
        pairs = [(vocab[a], vocab[b]) for a, b in model["merges"]]
        self.merges = [(left, right, vocab[a + b])
                       for (left, right), (a, b) in zip(pairs, model["merges"])]
        self.ranks = {left << SHIFT | right: rank for rank, (left, right) in enumerate(pairs)}
        self.pieces = Remembered(self._merge, cache_words)

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        return self.encode_batch(pa.array([text], pa.string()))[0].tolist()

    def encode_batch(self, texts: pa.Array, part_bytes: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many whole texts in a row, and where each text ends; null is empty.

        Larger parts are faster, as a word is looked up once in each, and take more memory.
        """
        found = [self._encode_part(part) for part in parts(texts, part_bytes) if len(part)]
        shifts = np.cumsum([0, *(len(ids) for ids, _ in found)])
        return (np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)]),
                np.concatenate([np.zeros(0, np.int64), *(ends + shift for (_, ends), shift in zip(found, shifts))]))

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for a few megabytes of text.

        No rule joins characters across a space, so each distinct run of characters
        between spaces is encoded once for all texts of the part.
        """
        runs = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = runs.flatten().dictionary_encode()
        found = self._encode_runs(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        known = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        at = coded.indices.to_numpy()
        counts = sizes[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        ids = known[np.repeat(shift, counts) + np.arange(ends[-1])]
        return ids, ends[runs.offsets.to_numpy()[1:]]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, joined by single spaces."""
        return " ".join(map(self.token_text.__getitem__, ids))

    def _encode_runs(self, runs: list[str]) -> list[list[int]]:
        """The ids of each run; a run holds no space and no line feed."""
        found, ids, pieces = [], [], self.pieces
        for piece in self.piece_pattern.findall(self._normalise("\n".join(runs)) + "\n"):
            if piece == "\n":
                found.append(ids)
                ids = []
            else:
                ids += pieces[piece]
        for i, run in enumerate(runs):
            if "<|" in run and self.special_pattern.search(run):
                parts = self.special_pattern.split(run)
                found[i] = [i for part in parts for i in (
                    self.specials.get(part) or self._encode_runs([part])[0])]
        return found if runs else []

    @staticmethod
    def _normalise(text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        # A capital sigma becomes a plain small one, wherever it stands.
        return text.replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()

    def _merge(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        ids = [self.byte_ids[byte] for byte in data]
        ids[-1] = self.last_byte_ids[data[-1]]
        size, rank_of, merges = len(ids), self.ranks.get, self.merges
        if size == 1:
            return tuple(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is the merge rank above the position: lowest rank first, then leftmost.
        queue = [rank << SHIFT | i for i in range(size - 1)
                 if (rank := rank_of(ids[i] << SHIFT | ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & MASK
            left, right, merged = merges[entry >> SHIFT]
            j = after[i]
            if ids[i] != left or j == size or ids[j] != right:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = merged, -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of(merged << SHIFT | ids[k])) is not None:
                    heappush(queue, rank << SHIFT | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(ids[h] << SHIFT | merged)) is not None:
                heappush(queue, rank << SHIFT | h)
        return tuple([i for i in ids if i >= 0])


class LibraryCodec(BpeCodec):
    """The same codec with the merges left to the ``tokenizers`` library's model."""

    def __init__(self, definition: str):
        super().__init__(definition)
        from tokenizers import Tokenizer

        self.symbols = byte_symbols()
        self.model = Tokenizer.from_str(definition).model

    def _merge(self, piece: str) -> tuple[int, ...]:
        coded = "".join([self.symbols[byte] for byte in piece.encode()])
        return tuple([token.id for token in self.model.tokenize(coded)])


def share_codec(spark: SparkSession, kind: Callable[[str], BpeCodec], tokenizer_file: str) -> Callable[[], BpeCodec]:
    """A function that gives every task of a Python worker the same codec.

    A broadcast dictionary lives as long as the worker, and so do the words it has met.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"definition": file.read()})

    def codec() -> BpeCodec:
        held = shared.value
        if "codec" not in held:
            held["codec"] = kind(held["definition"])
        return held["codec"]

    return codec


def encode_documents(docs: DataFrame, tokenizer_file: str, cache_words: int = 100_000) -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text, in place of ``text``.

    A null text counts as empty.  Any other columns stay; a column already named ``ids`` is
    replaced.  ``cache_words`` bounds the words that a worker remembers.
    """
    codec = share_codec(docs.sparkSession, partial(BpeCodec, cache_words=cache_words), tokenizer_file)
    docs = docs.drop("ids")
    schema = StructType([field for field in docs.schema if field.name != "text"]).add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, ends = codec().encode_batch(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
            yield batch.drop_columns(["text"]).append_column("ids", lists)
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text, decode it again, and fingerprint both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256``.  A null text counts as empty; repeated rows
    each give a row; an empty table gives none.
    """
    shared = share_codec(docs.sparkSession, BpeCodec, tokenizer_file)

    def start():
        codec = shared()
        decimal = {i: str(i) for i in codec.token_text}

        def convert(batch):
            ids, ends = codec.encode_batch(batch["text"])
            counts, id_digests, text_digests, first = [], [], [], 0
            for end in ends.tolist():
                own = ids[first:end].tolist()
                joined = " ".join(map(decimal.__getitem__, own))
                counts.append(len(own))
                id_digests.append(hashlib.sha256(joined.encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(own).encode()).hexdigest())
                first = end
            return {"doc_id": batch["doc_id"], "n_tokens": counts,
                    "ids_sha256": id_digests, "decoded_sha256": text_digests}

        return convert

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

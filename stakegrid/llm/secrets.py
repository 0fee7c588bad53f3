"""Secret scan: fixed patterns, and credential formats learned as probabilistic automata.

The values that the patterns find are labelled credentials.  For each kind a prefix
tree of all distinct values is counted, and states whose next characters are distributed
alike are merged, which leaves a small automaton of the format.  Every other long
string of letters and digits in a text is then scored by how likely the automata make
it, so credentials without a telling name beside them are found too.  A string without
a digit may be a word or a path; it has to be likelier as a credential than as text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import map_batches
from stakegrid.session import materialize

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[A-Za-z0-9+/_-]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# A beginning that fewer values share has no state of its own: what follows it counts from the start.
LEAST_SHARE = 1 / 500
# Beginnings are told apart by polynomial hashes modulo a prime.
PRIME, BASE = (1 << 61) - 1, 1_000_003_579
# Likelihoods are compared in steps of this size when the lowest share is set aside.
SCORE_STEPS = 1_000
CONFIDENCE = 0.05
ALPHABET = 66
LOWEST_SHARE = 0.02
MASK = "[secret]"


@dataclass
class State:
    """Strings that passed and ended here, and per next character their number and the state after it.

    Behind a character without a state, strings go on from the start.
    """

    passed: int = 0
    ended: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    after: dict[str, State] = field(default_factory=dict)


def beginnings(value: str) -> Iterable[tuple[int, str, int]]:
    """The hash of each beginning of ``value``, the character after it, and the hash with that character."""
    before = 0
    for char in value:
        after = (before * BASE + ord(char) + 1) % PRIME
        yield before, char, after
        before = after


def walk(value: str, edges: set[int]) -> Iterable[tuple[int, str]]:
    """The state at each character of ``value``, and at its end with an empty string.

    States are hashes of beginnings.  Behind a character that leads to none of ``edges``, the
    value goes on from the start.
    """
    state = 0
    for char in value:
        yield state, char
        after = (state * BASE + ord(char) + 1) % PRIME
        state = after if after in edges else 0
    yield state, ""


def prefix_tree(counts: dict[tuple[int, str], int]) -> State:
    """The tree of the common beginnings, from how often :func:`walk` met each state and character."""
    states = {state: State() for state, _ in counts} | {0: State()}
    for (state, char), count in sorted(counts.items()):
        own = states[state]
        own.passed += count
        if not char:
            own.ended = count
            continue
        own.counts[char] = count
        after = (state * BASE + ord(char) + 1) % PRIME
        if after in states:
            own.after[char] = states[after]
    return states[0]


def _alike(a: State, b: State) -> bool:
    """Whether two states agree, within chance, on endings, next characters and all that follows."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (a.passed ** -0.5 + b.passed ** -0.5)
        if bound >= 1:
            continue  # too few strings to tell them apart, and fewer still further on
        if abs(a.ended / a.passed - b.ended / b.passed) > bound:
            return False
        for char in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(char, 0) / a.passed - b.counts.get(char, 0) / b.passed) > bound:
                return False
            if char in a.after and char in b.after:
                stack.append((a.after[char], b.after[char]))
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of a tree to the states that the same characters reach from ``into``."""
    stack = [(into, tree)]
    while stack:
        into, tree = stack.pop()
        into.passed += tree.passed
        into.ended += tree.ended
        for char, count in tree.counts.items():
            into.counts[char] = into.counts.get(char, 0) + count
        for char, child in tree.after.items():
            if char in into.after:
                stack.append((into.after[char], child))
            else:
                into.after[char] = child


@dataclass
class Automaton:
    """Per state the log likelihood of each next character and of an ending."""

    steps: list[dict[str, tuple[float, int]]]
    unseen: list[float]
    endings: list[float]
    least: float = 0.0
    ordinary: Automaton | None = None

    def likelihood(self, value: str) -> float:
        """The mean log likelihood per character; an unseen character leads back to the start."""
        state, total = 0, 0.0
        for char in value:
            step, state = self.steps[state].get(char, (self.unseen[state], 0))
            total += step
        return (total + self.endings[state]) / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        """Whether ``value`` has this format and, without a digit, is not likelier as ordinary text."""
        score = self.likelihood(value)
        if score < self.least:
            return False
        return bool(DIGIT.search(value)) or (self.ordinary is not None and score > self.ordinary.likelihood(value))


def infer_automaton(tree: State) -> Automaton:
    """Merge compatible states of a prefix tree.

    Kept states are compared with each state just behind them, most visited first; it is
    folded into the first kept state that is alike, or is kept itself.
    """
    kept = [tree]
    while True:
        held = {id(state) for state in kept}
        border = [(-state.counts[char], i, char) for i, state in enumerate(kept)
                  for char, child in state.after.items() if id(child) not in held]
        if not border:
            break
        _, i, char = min(border)
        child = kept[i].after[char]
        match = next((state for state in kept if _alike(state, child)), None)
        if match is None:
            kept.append(child)
        else:
            kept[i].after[char] = match
            _fold(match, child)
    number = {id(state): i for i, state in enumerate(kept)}
    logs = lambda state, count: math.log((count + 0.1) / (state.passed + 0.1 * ALPHABET))
    return Automaton(
        [{char: (logs(state, count), number[id(state.after.get(char, tree))]) for char, count in state.counts.items()}
         for state in kept],
        [logs(state, 0) for state in kept], [logs(state, state.ended) for state in kept])


WORD_CHARS = sorted(filter(WORD.fullmatch, map(chr, range(128))))
# The place of each byte in WORD_CHARS, from 1; 0 stands for all that is outside of words.
WORD_CODES = np.zeros(256, dtype=np.int16)
WORD_CODES[[ord(char) for char in WORD_CHARS]] = range(1, len(WORD_CHARS) + 1)


def neighbours(texts: Iterable[tuple[str, list[tuple[int, int, int, str]]]]) -> Counter[tuple[str, str]]:
    """How often each character follows another in the words of texts, outside of the given spans.

    The empty string stands for the beginning and the end of a word.
    """
    parts = [""]
    for text, spans in texts:
        at = 0
        for start, _, end, _ in spans:
            parts.append(text[at:max(start, at)])
            at = max(at, end)
        parts.append(text[at:])
    codes = WORD_CODES[np.frombuffer(" ".join([*parts, ""]).encode("utf-8", "replace"), dtype=np.uint8)]
    size = len(WORD_CHARS) + 1
    counts = np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)
    chars = ["", *WORD_CHARS]
    return Counter({(chars[pair // size], chars[pair % size]): int(counts[pair])
                    for pair in np.flatnonzero(counts).tolist() if pair})


def ordinary_automaton(counts: dict[tuple[str, str], int]) -> Automaton:
    """An automaton of ordinary words whose state is the last character, from the counts of ``neighbours``."""
    states = {"": State()} | {char: State() for char in sorted({char for pair in counts for char in pair} - {""})}
    for (before, after), count in counts.items():
        states[before].passed += count
        if after:
            states[before].counts[after] = count
        else:
            states[before].ended = count
    number = {char: i for i, char in enumerate(states)}
    logs = lambda state, count: math.log((count + 0.1) / (state.passed + 0.1 * ALPHABET))
    return Automaton([{char: (logs(state, count), number[char]) for char, count in state.counts.items()}
                      for state in states.values()],
                     [logs(state, 0) for state in states.values()],
                     [logs(state, state.ended) for state in states.values()])


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, index of the kind, end and value of what the fixed patterns find."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


def _count_values(values: DataFrame, start, schema: str) -> DataFrame:
    """Sums of ``n`` over all ``values`` by the other columns that ``start`` makes of them."""
    found = map_batches(values, start, f"{schema}, n long")
    return found.groupBy(*[c for c in found.columns if c != "n"]).agg(F.sum("n").alias("n"))


def learn_formats(docs: DataFrame) -> list[Automaton]:
    """One automaton for each kind, from all distinct values found in ``docs``.

    A kind with fewer than two values has no automaton.  Ordinary text is learned from all
    texts without these values.  Tasks count; only counts of common beginnings, of pairs
    of characters and of rounded likelihoods reach the driver.
    """
    ordinary_text = KINDS.index("format")

    def start():
        def convert(batch):
            texts = [text.as_py() or "" for text in batch["text"]]
            spans = [base_spans(text) for text in texts]
            rows = [(kind, value, "", 1) for found in spans for _, kind, _, value in found]
            rows += [(ordinary_text, a, b, n) for (a, b), n in neighbours(zip(texts, spans)).items()]
            return {name: [row[i] for row in rows] for i, name in enumerate(("kind", "value", "next", "n"))}
        return convert

    found = materialize(_count_values(docs.select("text"), start, "kind int, value string, next string"), "credentials")
    pairs = found.where(F.col("kind") == ordinary_text).collect()
    ordinary = ordinary_automaton({(row.value, row.next): row.n for row in sorted(pairs)})
    values = found.where(F.col("kind") < ordinary_text).select("kind", "value")
    sizes = {row.kind: row["count"] for row in values.groupBy("kind").count().collect() if row["count"] > 1}
    if not sizes:
        return []

    def start_beginnings():
        def convert(batch):
            seen = Counter((kind, after) for kind, value in zip(batch["kind"].to_pylist(), batch["value"].to_pylist())
                           for _, _, after in beginnings(value))
            return {"kind": [kind for kind, _ in seen], "state": [state for _, state in seen], "n": list(seen.values())}
        return convert

    least = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(max(2, math.ceil(LEAST_SHARE * size))))
                         for kind, size in sizes.items()])
    common = _count_values(values, start_beginnings, "kind int, state long").where(F.col("n") >= least).collect()
    states = {kind: {row.state for row in common if row.kind == kind} for kind in sizes}

    def start_walks():
        def convert(batch):
            seen = Counter((kind, *step) for kind, value in zip(batch["kind"].to_pylist(), batch["value"].to_pylist())
                           if kind in states for step in walk(value, states[kind]))
            return {"kind": [key[0] for key in seen], "state": [key[1] for key in seen],
                    "next": [key[2] for key in seen], "n": list(seen.values())}
        return convert

    steps = _count_values(values, start_walks, "kind int, state long, next string").collect()
    formats = {kind: infer_automaton(prefix_tree({(row.state, row.next): row.n for row in steps if row.kind == kind}))
               for kind in sorted(sizes)}

    def start_scores():
        def convert(batch):
            seen = Counter((kind, math.floor(formats[kind].likelihood(value) * SCORE_STEPS))
                           for kind, value in zip(batch["kind"].to_pylist(), batch["value"].to_pylist()) if kind in formats)
            return {"kind": [kind for kind, _ in seen], "score": [score for _, score in seen], "n": list(seen.values())}
        return convert

    scores = sorted(_count_values(values, start_scores, "kind int, score long").collect())
    for kind, automaton in formats.items():
        below = 0
        for row in scores:
            if row.kind == kind:
                automaton.least = row.score / SCORE_STEPS
                below += row.n
                if below > int(LOWEST_SHARE * sizes[kind]):
                    break
        automaton.ordinary = ordinary
    return list(formats.values())


def find_secrets(text: str, formats: list[Automaton]) -> list[tuple[int, int, int]]:
    """Start, index of the kind and end of every secret of a whole text, in order."""
    spans = [span[:3] for span in base_spans(text)]
    # Spans and candidates come in order, so both are walked through once.
    taken, reach = iter([*spans, (len(text), 0, 0)]), 0
    ahead = next(taken)
    for match in CANDIDATE.finditer(text):
        while ahead[0] < match.end():
            reach, ahead = max(reach, ahead[2]), next(taken, (len(text), 0, 0))
        value = match[0]
        if reach > match.start() or not re.search("[A-Za-z]", value):
            continue
        if any(automaton.accepts(value) for automaton in formats):
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def scan_documents(docs: DataFrame, formats: list[Automaton]) -> DataFrame:
    """All secrets of every whole text.

    Returns ``doc_id`` and ``secrets``, an array of (kind, start, end) by start and then
    kind; positions count characters and the end is exclusive.  A null text counts as
    empty; repeated rows each give a row.
    """

    def start():
        def convert(batch):
            return {"doc_id": batch["doc_id"], "secrets": [
                [{"kind": KINDS[kind], "start": first, "end": end}
                 for first, kind, end in find_secrets(text.as_py() or "", formats)]
                for text in batch["text"]]}
        return convert

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def mask_secrets(docs: DataFrame, formats: list[Automaton]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; a null text stays null."""

    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for first, _, end in find_secrets(text, formats):
            if first >= at:
                parts += [text[at:first], MASK]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(text.as_py()) for text in texts], pa.string())

    return docs.withColumn("text", mask("text"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts, a fingerprint of the pattern spans and all spans written as kind:start:end."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))

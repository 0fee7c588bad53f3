"""Mixing of domains to target weights with soft membership.

A classifier learned from labelled rows gives each document a probability for every
domain.  Each document then gets a rate, the number of times it should appear, so that the
expected tokens of the domains match their targets.  The rates solve a least-squares
problem by projected gradient steps: one pass over the documents sums the expected
tokens of each domain, and only those few sums reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import coded_words, free_name, map_batches, parts
from stakegrid.session import materialize

TEXTS_PER_DOMAIN = 1_000
VOCABULARY = 20_000
# A text counts as this many words of evidence, so that long ones stay soft members.
EVIDENCE_WORDS = 10
STEPS = 40
PULL = 0.01
CLOSE = 1e-4


@dataclass
class DomainClassifier:
    """Per known word and domain the log likelihood, and the log share of each domain."""

    domains: list[str]
    index: dict[str, int]
    weights: np.ndarray
    prior: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of words and the domain probabilities of each whole text."""
        words, at, offsets = coded_words(texts)
        known = np.array([self.index.get(word, 0) for word in words], dtype=np.int64)
        add = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
        counts = np.diff(offsets)
        weights = self.weights[known]
        evidence = np.stack([add(column[at]) for column in weights.T], axis=1)
        evidence *= np.minimum(1, EVIDENCE_WORDS / np.maximum(counts, 1))[:, None]
        logits = evidence + self.prior
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return counts, odds / odds.sum(axis=1, keepdims=True)


def _common_words(texts: DataFrame, domains: int) -> tuple[list[str], np.ndarray]:
    """The most frequent words of ``texts`` and how often each stands in the texts of every ``owner``.

    Words are counted on the executors; only the vocabulary reaches the driver.
    """

    def start():
        def convert(batch):
            words, at, offsets = coded_words(batch["text"])
            owner = np.repeat(batch["owner"].to_numpy(), np.diff(offsets)).astype(np.int64)
            places, n = np.unique(at * domains + owner, return_counts=True)
            return {"word": [words[i] for i in places // domains], "owner": places % domains, "n": n}
        return convert

    found = map_batches(texts.select("owner", "text"), start, "word string, owner int, n long")
    top = (found.groupBy("word", "owner").agg(F.sum("n").alias("n"))
           .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list("owner").alias("owners"), F.collect_list("n").alias("counts"))
           .orderBy(F.desc("total"), "word").limit(VOCABULARY).toArrow().combine_chunks())
    counts = np.zeros((top.num_rows, domains), dtype=np.int64)
    for row, (owners, own) in enumerate(zip(top["owners"], top["counts"])):
        counts[row, owners.values.to_numpy()] = own.values.to_numpy()
    return top["word"].to_pylist(), counts


def learn_domains(docs: DataFrame, domain: str, texts: int = TEXTS_PER_DOMAIN) -> DomainClassifier:
    """Learn word likelihoods from about ``texts`` distinct texts of every ``domain`` that is not null.

    All rows decide which domains there are and how large they are.  The texts are those
    with the smallest hashes, all of them where a domain has fewer.  Without any labelled
    row there is one domain, the empty string.
    """
    labelled = (docs.where(F.col(domain).isNotNull())
                .select(F.col(domain).cast("string").alias("domain"), "text")
                .withColumn("order", F.when(F.col("text").isNotNull(), F.xxhash64("text"))))
    sizes = labelled.groupBy("domain").agg(F.count("*"), F.approx_count_distinct("order")).collect()
    rows_of = {name: rows for name, rows, _ in sizes}
    domains = sorted(rows_of) or [""]
    # Hashes are spread evenly, so the share of them below a limit is the share of texts.
    limits = [(name, domains.index(name), min((1 << 63) - 1, (texts << 64) // max(distinct, 1) - (1 << 63)))
              for name, _, distinct in sizes]
    limits = docs.sparkSession.createDataFrame(limits, "domain string, owner int, last long")
    chosen = labelled.join(F.broadcast(limits), "domain").where("order <= last").dropDuplicates(["domain", "order"])
    words, counts = _common_words(chosen, len(domains))
    smooth = counts + 0.5
    likelihood = np.log(smooth / smooth.sum(axis=0)) if words else np.zeros((0, len(domains)))
    likelihood -= likelihood.mean(axis=1, keepdims=True) if words else 0
    shares = np.array([rows_of.get(name, 0) + 1 for name in domains], dtype=float)
    # Entry 0 stands for every word that is not known and says nothing.
    return DomainClassifier(domains, {word: n for n, word in enumerate(words, 1)},
                            np.vstack([np.zeros(len(domains)), likelihood]), np.log(shares / shares.sum()))


@dataclass
class Mix:
    """The classifier, the targets in tokens, and the gradient of every step taken."""

    classifier: DomainClassifier
    targets: np.ndarray
    reached: np.ndarray
    least_rate: float
    gradients: list[np.ndarray]

    def rates(self, memberships: np.ndarray) -> np.ndarray:
        """The rate of each document after all steps; it depends on its memberships alone."""
        rate = np.full(len(memberships), max(1.0, self.least_rate))
        for gradient in self.gradients:
            rate = np.maximum(self.least_rate, rate - memberships @ gradient - PULL * (rate - 1))
        return rate


def tempered(shares: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Weights that raise the small domains: the shares to a power below one."""
    raised = shares ** power
    return raised / raised.sum()


def fit_mix(docs: DataFrame, domain: str = "lang", weights: dict[str, float] | None = None,
            least_rate: float = 0.0) -> Mix:
    """Fit rates so that the domains' expected tokens are in proportion to ``weights``.

    Without weights the present shares are tempered; a weight for an unknown domain is an
    error.  The total is the smallest at which no domain has to shrink.  ``least_rate`` 1
    keeps every document.
    """
    classifier = learn_domains(docs, domain)
    if unknown := set(weights or ()) - set(classifier.domains):
        raise ValueError(f"weights for unknown domains: {sorted(unknown)}")

    def describe():
        def convert(batch):
            counts, memberships = classifier.posteriors(batch["text"])
            return {"tokens": counts, "memberships": list(memberships)}
        return convert

    members = materialize(map_batches(docs.select("text"), describe, "tokens long, memberships array<double>"), "mixing")
    size = len(classifier.domains)
    mix = Mix(classifier, np.zeros(size), np.zeros(size), least_rate, [])

    def expected() -> np.ndarray:
        def start():
            def convert(batch):
                shares = np.array(batch["memberships"].flatten()).reshape(batch.num_rows, -1)
                weight = mix.rates(shares) * np.array(batch["tokens"])
                return {"sums": [weight @ shares]}
            return convert

        sums = map_batches(members, start, "sums array<double>")
        row = sums.agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).first()
        return np.array([value or 0.0 for value in row])

    present = expected()
    if not present.sum():
        return mix
    shares = present / present.sum()
    if weights is None:
        wanted = tempered(shares)
    else:
        wanted = np.array([weights.get(name, 0.0) for name in classifier.domains])
        wanted = wanted / wanted.sum()
    needed = np.where(wanted > 0, present / np.where(wanted > 0, wanted, 1), 0)
    mix.targets = wanted * needed.max()
    mix.reached = present
    for _ in range(STEPS):
        # Misses relative to the domain's present size, so that small domains move as fast.
        miss = (mix.reached - mix.targets) / np.maximum(present, 1)
        mix.gradients.append(0.9 * miss)
        before, mix.reached = mix.reached, expected()
        if np.abs(mix.reached - before).sum() <= CLOSE * mix.targets.sum():
            break
    return mix


def _copies(rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Whole numbers with the rates as their means; ``draws`` are uniform from 0 to 1."""
    return np.floor(rates + draws).astype(np.int64)


def document_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add ``tokens``, ``memberships`` by domain, ``rate`` and ``copies`` to every document.

    A null text counts as empty and has the domains' shares as memberships.  Copies round
    the rate up or down by a hash of the id and the text, so a repeated task agrees.
    """

    def start():
        names = mix.classifier.domains

        def convert(batch):
            tokens, memberships = mix.classifier.posteriors(batch["text"])
            rates = mix.rates(memberships)
            return {"doc_id": batch["doc_id"], "tokens": tokens,
                    "memberships": [list(zip(names, row)) for row in memberships.tolist()],
                    "rate": rates, "copies": _copies(rates, batch["draw"].to_numpy())}
        return convert

    return map_batches(docs.select("doc_id", "text", _draw().alias("draw")), start,
                       "doc_id long, tokens long, memberships map<string, double>, rate double, copies long")


def _draw() -> Column:
    """A number from 0 to 1 that only the row decides."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with each row as often as its rate says, all columns unchanged."""

    @F.arrow_udf("int")
    def copies(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rates = np.concatenate([mix.rates(mix.classifier.posteriors(part)[1]) for part in parts(texts)])
        return pa.array(_copies(rates, draws.to_numpy(zero_copy_only=False)), pa.int32())

    copy = free_name(docs, "copy")
    repeated = docs.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies("text", _draw()))))
    return repeated.drop(copy)

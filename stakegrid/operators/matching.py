"""Fuzzy matching of unresolved owner names to dictionary names.

Names are normalised to token sets (NFKC, lower case, non-alphanumerics as
spaces).  Similar pairs are found with the prefix-filter join: sort each
set's tokens from rarest to most common; two sets with Jaccard index at least
``t`` must share one of their first tokens, since what follows weighs less than
the share ``t`` of a set.  So the join on these tokens, plus a size filter, yields
every qualifying pair without comparing all pairs, and rare tokens keep the join small.
"""

from __future__ import annotations

import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.session import materialize


@F.pandas_udf(T.ArrayType(T.StringType()))
def name_tokens(names: pd.Series) -> pd.Series:
    """Distinct tokens of each name: NFKC, lower case, non-alphanumerics as separators."""
    def tokens(name):
        if name is None:
            return None
        text = unicodedata.normalize("NFKC", name).lower()
        cleaned = "".join(ch if ch.isalnum() else " " for ch in text)
        return sorted(set(cleaned.split()))
    return names.map(tokens)


def tokenised(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Names with their token set and its size; names without tokens are dropped."""
    out = names.withColumn("tokens", name_tokens(F.col(name_col)))
    return out.where(F.size("tokens") > 0).withColumn("n_tokens", F.size("tokens"))


def _weighted(sets: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """``key`` with ``tokens`` (structs of df, token and weight, rarest first) and their total ``weight``."""
    token_weights = F.transform("tokens", lambda t: t["weight"])
    return (sets.select(key, F.explode("tokens").alias("token")).join(weights, "token")
            .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("df", "token", "weight"))).alias("tokens"))
            .withColumn("weight", _total(token_weights)))


def _total(weights: F.Column) -> F.Column:
    return F.aggregate(weights, F.lit(0).cast("long"), lambda total, weight: total + weight)


def _prefixes(sets: DataFrame, key: str, threshold: Fraction) -> DataFrame:
    """``key`` and ``weight`` with each token that a similar set may share first.

    A token belongs to them while it and all more common ones of its set weigh at least
    the share ``threshold`` of the set: sets that share only what follows overlap too little.
    """
    num, den = threshold.numerator, threshold.denominator
    rest = lambda i: _total(F.transform(F.slice("tokens", i + 1, F.size("tokens")), lambda t: t["weight"]))
    first = F.filter("tokens", lambda t, i: rest(i) * den >= F.col("weight") * num)
    return sets.select(key, "weight", F.explode(first).alias("_t")).select(key, "weight", F.col("_t.token").alias("token"))


def similar_pairs(left: DataFrame, right: DataFrame, threshold: Fraction = Fraction(4, 5),
                  by_rarity: bool = False) -> DataFrame:
    """Every (left name, right name) pair whose token sets have Jaccard index >= ``threshold``.

    ``left`` has ``name``; ``right`` has ``name`` and ``id``.  Returns ``name``,
    ``candidate``, ``candidate_id`` and the exact ``similarity``.  With ``by_rarity`` a
    token weighs the more the fewer names hold it, so that legal forms such as
    "Pvt Ltd", which many names share, make no pair alike.
    """
    num, den = threshold.numerator, threshold.denominator
    # Storing the token sets runs the Python tokenizer once per name.
    lt = materialize(tokenised(left.select(F.col("name").alias("l_name")).distinct(), "l_name"), "tokens")
    rt = materialize(tokenised(right.select(F.col("name").alias("r_name")).distinct(), "r_name"), "tokens")
    weights = (lt.select(F.explode("tokens").alias("token"))
               .unionByName(rt.select(F.explode("tokens").alias("token")))
               .groupBy("token").agg(F.count(F.lit(1)).alias("df")))
    weight = F.lit(1)
    if by_rarity:
        # Hundredths of the bits that a token tells about which name it is, one at least.
        weight = F.floor(100 * F.log2(F.lit(lt.count() + rt.count()) / F.col("df"))) + 1
    weights = weights.withColumn("weight", weight.cast("long"))
    lw = materialize(_weighted(lt, "l_name", weights), "token-weights")
    rw = materialize(_weighted(rt, "r_name", weights), "token-weights")
    lp = _prefixes(lw, "l_name", threshold).withColumnRenamed("weight", "l_w")
    rp = _prefixes(rw, "r_name", threshold).withColumnRenamed("weight", "r_w")
    # Jaccard >= t needs t * |l| <= |r| <= |l| / t.
    cand = (lp.join(rp, "token")
            .where((F.col("r_w") * den >= F.col("l_w") * num) & (F.col("l_w") * den >= F.col("r_w") * num))
            .select("l_name", "r_name").distinct())
    pairs = (cand.where(F.col("l_name") != F.col("r_name"))
             .join(lw.select("l_name", F.col("tokens").alias("lt")), "l_name")
             .join(rw.select("r_name", F.col("tokens").alias("rt")), "r_name"))
    weigh = lambda tokens: _total(F.transform(tokens, lambda t: t["weight"]))
    scored = pairs.withColumns({"_i": weigh(F.array_intersect("lt", "rt")), "_u": weigh(F.array_union("lt", "rt"))})
    ids = right.select(F.col("name").alias("r_name"), F.col("id").alias("candidate_id")).distinct()
    names = lambda tokens: F.transform(tokens, lambda t: t["token"])
    return (scored.where(F.col("_i") * den >= F.col("_u") * num).join(ids, "r_name")
            .select(F.col("l_name").alias("name"), F.col("r_name").alias("candidate"), "candidate_id",
                    (F.col("_i") / F.col("_u")).alias("similarity"),
                    names("lt").alias("name_tokens"), names("rt").alias("candidate_tokens")))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Features of a (name, candidate) pair for the learned matcher."""
    def grams(c):
        s = F.lower(F.regexp_replace(c, r"\s+", " "))
        padded = F.concat(F.lit("  "), s, F.lit("  "))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
                                            lambda i: F.substring(padded, i, 3)))
    g1, g2 = grams(F.col("name")), grams(F.col("candidate"))
    len1, len2 = F.length("name"), F.length("candidate")
    return pairs.withColumns({
        "f_token_jaccard": F.col("similarity"),
        "f_trigram_jaccard": F.size(F.array_intersect(g1, g2)) / F.size(F.array_union(g1, g2)),
        "f_length_ratio": F.least(len1, len2) / F.greatest(len1, len2),
        "f_same_first_token": (F.get("name_tokens", 0) == F.get("candidate_tokens", 0)).cast("double"),
        "f_token_count_gap": F.abs(F.size("name_tokens") - F.size("candidate_tokens")).cast("double"),
    })


FEATURES = ["f_token_jaccard", "f_trigram_jaccard", "f_length_ratio", "f_same_first_token", "f_token_count_gap"]


def learned_resolution(unresolved: DataFrame, resolved: DataFrame, dictionary: DataFrame,
                       threshold: Fraction = Fraction(1, 2), min_confidence: float = 0.5,
                       labelled_names: int = 20_000):
    """Fit a logistic-regression matcher and resolve each unresolved name to its best candidate.

    The matcher learns from at most ``labelled_names`` exactly resolved names, those with
    the smallest hashes: a similar dictionary name with the same ID is a variant of the same
    company's name, any other is not.  Returns ``(resolutions, model)``: one row per
    unresolved name whose best candidate reaches ``min_confidence``, with ``BVD_ID`` and
    ``confidence``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labelled = materialize(resolved.select("name", F.col("id").alias("_true_id"))
                           .orderBy(F.xxhash64("name"), "name", "_true_id").limit(labelled_names), "labelled-names")
    names = unresolved.select("name").unionByName(labelled.select("name"))
    # The fit reads its pairs many times, and both uses share one similarity join.
    pairs = materialize(pair_features(similar_pairs(names, dictionary, threshold, by_rarity=True)), "name-pairs")
    train = pairs.join(labelled, "name").withColumn(
        "label", (F.col("candidate_id") == F.col("_true_id")).cast("double"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    candidates = pairs.join(unresolved.select("name"), "name", "left_semi")
    scored = model.transform(candidates).withColumn(
        "confidence", F.get(vector_to_array("probability"), 1))
    best = (scored.groupBy("name")
            .agg(F.max_by(F.struct("candidate", "candidate_id", "confidence"),
                          F.struct("confidence", "candidate")).alias("_b")))
    out = best.select("name", F.col("_b.candidate").alias("candidate"), F.col("_b.candidate_id").alias("BVD_ID"),
                      F.col("_b.confidence").alias("confidence"))
    return out.where(F.col("confidence") >= min_confidence), model

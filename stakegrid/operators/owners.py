"""One identity for every owner that panels name, whatever the spelling.

An owner is its company ID where the name, or another spelling of it in the registers, has one.
Two names are spellings of each other when they have the same plain form.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegrid.operators.names import name_id_dictionary


def plain_form(name: str) -> str:
    """NFKC, lower case, and only letters and digits, with single spaces between words."""
    letters = unicodedata.normalize("NFKC", name).lower()
    if letters.isascii():  # the same, faster
        return " ".join(re.findall("[a-z0-9]+", letters))
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in letters).split())


# Whole replies are turned into plain forms too, so about this much text is worked on at once.
PIECE_BYTES = 4 << 20


def plain_forms(values: pa.Array) -> pa.Array:
    """The plain form of each value; null stays null."""
    length = max(1, len(values) * PIECE_BYTES // max(values.nbytes, PIECE_BYTES))
    pieces = (values.slice(first, length) for first in range(0, max(1, len(values)), length))
    return pa.concat_arrays([
        pa.array([None if value is None else plain_form(value) for value in piece.to_pylist()], pa.string())
        for piece in pieces])


def plain_column(name: str) -> Column:
    """The plain form of each value of a column; null stays null."""
    def convert(names: pa.Array) -> pa.Array:
        return plain_forms(names)

    return F.arrow_udf(convert, "string")(F.col(name))


def _named_ids(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """How many ``rows`` give an ID to each plain form; a row counts once for each form and ID."""
    # Most rows repeat, so they are counted before their names are worked on.
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    counted = rows.groupBy(*columns).agg(F.count("*").alias("rows"))
    plain = counted.select("*", *[plain_column(name).alias(f"plain_{i}") for i, (name, _) in enumerate(pairs)])
    found = F.array_distinct(F.array(*[F.struct(F.col(f"plain_{i}").alias("plain"), F.col(owner_id).alias("id"))
                                       for i, (_, owner_id) in enumerate(pairs)]))
    return plain.select(F.explode(found).alias("pair"), "rows").select("pair.*", "rows").where("plain != '' and id != ''")


def plain_names_of_ids(ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """Every plain form and ID that go together in the registers, with the number of ``rows`` that say so."""
    votes = _named_ids(ownership_names, [("CompanyName", "bvd_id_number"), ("Orbis_controlling_name", "controlling_bvd_id")]) \
        .unionByName(_named_ids(control_years, [("Orbis_controlling_name", "controlling_bvd_id"),
                                                ("controlling_firm_name", "controlling_bvd_id")]))
    return votes.groupBy("plain", "id").agg(F.sum("rows").alias("rows"))


def spelling_ids(ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """For each plain form the ID that most register rows give it; ties go to the smallest ID."""
    counted = plain_names_of_ids(ownership_names, control_years)
    return counted.groupBy("plain").agg(F.min_by("id", F.struct(-F.col("rows"), "id")).alias("spelled_id"))


def owner_identities(names: DataFrame, ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """``name`` and ``owner_id`` for each distinct name that has a letter or digit.

    The name dictionary decides first, then the registers' spellings.  Names known to neither share
    an identity if their plain forms are equal.
    """
    plain = names.select("name").distinct().withColumn("plain", plain_column("name")).where("plain != ''")
    exact = name_id_dictionary(ownership_names).select("name", F.col("id").alias("exact_id"))
    known = plain.join(exact, "name", "left").join(spelling_ids(ownership_names, control_years), "plain", "left")
    return known.select("name", F.coalesce("exact_id", "spelled_id", F.concat(F.lit("name:"), "plain")).alias("owner_id"))


def owner_holdings(panel: DataFrame, ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """Every parent and ultimate owner of the panels once, with its spellings, companies and span of years."""
    owners = F.array_distinct(F.array("parent_company_name_orbis", "GUO"))
    held = (panel.select("BVD_ID", "year", F.explode(owners).alias("name")).where("name is not null")
            .groupBy("name", "BVD_ID").agg(F.min("year").alias("from_year"), F.max("year").alias("to_year")))
    return (held.join(owner_identities(held, ownership_names, control_years), "name").groupBy("owner_id")
            .agg(F.array_sort(F.collect_set("name")).alias("names"), F.countDistinct("BVD_ID").alias("companies"),
                 F.min("from_year").alias("from_year"), F.max("to_year").alias("to_year")))

"""Owners in structured panels that no source of the panel names.

A panel is structured from a research reply and the company's register rows.  An owner that neither
names, in any spelling the registers know, may be invented and should be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.operators.owners import owner_identities, plain_column, plain_names_of_ids


def named_owners(panel: DataFrame) -> DataFrame:
    """``BVD_ID``, ``model``, ``name`` and ``years`` for each parent and ultimate owner that a panel names."""
    owners = F.array_distinct(F.array("parent_company_name_orbis", "GUO"))
    return (panel.select("BVD_ID", "model", "year", F.explode(owners).alias("name")).where("name is not null")
            .groupBy("BVD_ID", "model", "name").agg(F.array_sort(F.collect_set("year")).alias("years")))


def owner_spellings(names: DataFrame, ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """``name`` and ``spellings``, its plain form and those of all register names with the same company ID.

    Names without a letter or digit are left out.
    """
    known = owner_identities(names, ownership_names, control_years).withColumn("plain", plain_column("name"))
    others = plain_names_of_ids(ownership_names, control_years).select(F.col("id").alias("owner_id"), F.col("plain").alias("other"))
    return (known.join(others, "owner_id", "left").groupBy("name", "plain").agg(F.collect_set("other").alias("others"))
            .select("name", F.array_union(F.array("plain"), "others").alias("spellings")))


def unsupported_owners(owners: DataFrame, research: DataFrame, register_owners: DataFrame,
                       ownership_names: DataFrame, control_years: DataFrame) -> DataFrame:
    """The ``owners`` (see :func:`named_owners`) of which no spelling stands in the panel's sources.

    ``research`` holds ``BVD_ID``, ``model``, ``research_log_id`` and ``research_text``; ``register_owners`` holds
    ``BVD_ID`` and ``name``.  A spelling must stand there as whole words side by side; case and
    punctuation do not matter.
    """
    # Plain forms hold letters, digits and spaces alone, so no spelling reaches across a bar.
    in_register = (register_owners.where("name is not null").distinct().withColumn("plain", plain_column("name"))
                   .groupBy("BVD_ID").agg(F.array_join(F.collect_set("plain"), " | ").alias("in_register")))
    # No filter on the text: it would be pushed below the choice of the newest replies, and all would be parsed.
    texts = research.select("BVD_ID", "model", F.when(F.col("research_text").isNotNull(), F.col("research_log_id"))
                            .alias("research_log_id"), plain_column("research_text").alias("in_research"))
    sources = F.concat(F.lit(" "), F.concat_ws(" | ", "in_research", "in_register"), F.lit(" "))
    found = F.exists("spellings", lambda spelling: F.contains(sources, F.concat(F.lit(" "), spelling, F.lit(" "))))
    return (owners.join(owner_spellings(owners, ownership_names, control_years), "name")
            .join(texts, ["BVD_ID", "model"], "left").join(in_register, "BVD_ID", "left").where(~found)
            .select("BVD_ID", "model", "name", "years", "research_log_id"))

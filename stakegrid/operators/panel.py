"""Turning structured replies into the company-year-owner panel.

The whole chain is one lazy plan over all companies: parse, cast, expand
owner slots, pick the preferred owner with a window, resolve names by lookup
joins, then mask and clean.  No step needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.functions.cells import cell_text
from stakegrid.functions.cleaning import country_alias, sentinel_to_null
from stakegrid.operators.names import first_company_names, name_id_dictionary
from stakegrid.operators.replies import (
    cyclic_explode, integer_cells_to_long, latest_reply_cells, owner_cells_to_arrays,
)
from stakegrid.schemas import MASK_KEEP, PANEL_COLUMNS, PANEL_SCHEMA, PREFERRED_COUNTRY

PANEL_KEY = ["BVD_ID", "model", "row_pos", "owner_pos"]
SCALAR_CELLS = ("company_name", "company_international_name", "sources")


def typed_reply_rows(cells: DataFrame) -> DataFrame:
    """Cells typed for the panel: integers cast, scalar cells as text, owner cells as lists."""
    typed = integer_cells_to_long(owner_cells_to_arrays(cells))
    return typed.withColumns({c: cell_text(F.col(c)) for c in SCALAR_CELLS})


def owner_slots(cells: DataFrame) -> DataFrame:
    """Typed reply rows expanded to one row per owner slot."""
    return cyclic_explode(typed_reply_rows(cells))


def preferred_country_owner(rows: DataFrame, country: str = PREFERRED_COUNTRY,
                            out: str = "GUO_fav_India") -> DataFrame:
    """Give each row its company-year's last ultimate owner from ``country``, else its own.

    The group is (BVD_ID, model, year), null years forming one group; "last"
    is in (row_pos, owner_pos) order.  A winning null falls back to each row's own GUO.
    """
    w = Window.partitionBy("BVD_ID", "model", "year")
    candidate = F.max_by(F.col("GUO"), F.when(F.col("GUO_country") == F.lit(country),
                                               F.struct("row_pos", "owner_pos"))).over(w)
    return rows.withColumn(out, F.coalesce(candidate, F.col("GUO")))


def resolve_name(rows: DataFrame, dictionary: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Attach ``id_col`` by exact lookup of ``name_col``; unmatched rows keep a null ID."""
    lookup = dictionary.select(F.col("name").alias(f"_{id_col}_name"), F.col("id").alias(id_col))
    return (rows.join(lookup, rows[name_col] == lookup[f"_{id_col}_name"], "left")
            .drop(f"_{id_col}_name"))


def resolve_ids(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """IDs for the parent and ultimate-owner names."""
    rows = resolve_name(rows, dictionary, "parent_company_name_orbis", "parent_BVD_ID")
    return resolve_name(rows, dictionary, "GUO", "GUO_BVD_ID")


def mask_before_establishment(panel: DataFrame) -> DataFrame:
    """Null every panel column except the keys and sources where year < establishment year."""
    before = F.col("year") < F.col("establishment_year")
    return panel.withColumns({
        c: F.when(before, F.lit(None).cast(PANEL_SCHEMA[c].dataType)).otherwise(F.col(c))
        for c in PANEL_COLUMNS if c not in MASK_KEEP
    })


def clean_panel(panel: DataFrame) -> DataFrame:
    """Placeholders to null in every string column, then the country aliases."""
    strings = [c for c in PANEL_COLUMNS if c not in ("year", "establishment_year", "JV")]
    cleaned = panel.withColumns({c: sentinel_to_null(F.col(c)) for c in strings})
    return cleaned.withColumns({c: country_alias(F.col(c))
                                for c in ("parent_company_country", "GUO_country")})


def unmasked_panel(cells: DataFrame, company_names: DataFrame, dictionary: DataFrame,
                   country: str = PREFERRED_COUNTRY) -> DataFrame:
    """Panel rows of register companies, before masking and cleaning.

    ``cells`` are reply cells of complete tables only, as given by
    ``latest_reply_cells(log, complete_only=True)``.  The other two are results of
    ``first_company_names`` and ``name_id_dictionary``.
    """
    orbis = company_names.select("BVD_ID", F.col("company_name").alias("company_name_orbis"))
    # The inner join keeps only companies of the register and stamps their register name.
    slots = owner_slots(cells.join(orbis, "BVD_ID"))
    preferred = preferred_country_owner(slots, country)
    resolved = resolve_ids(preferred, dictionary)
    resolved = resolve_name(resolved, dictionary, "GUO_fav_India", "GUO_fav_India_BVD_ID")
    return resolved.select(*PANEL_COLUMNS, "model", "row_pos", "owner_pos")


def format_with_lookups(cells: DataFrame, company_names: DataFrame, dictionary: DataFrame,
                        country: str = PREFERRED_COUNTRY) -> DataFrame:
    """The final panel from lookups that are already built, as for :func:`unmasked_panel`."""
    return clean_panel(mask_before_establishment(unmasked_panel(cells, company_names, dictionary, country)))


def format_replies(cells: DataFrame, firm_years: DataFrame, ownership_names: DataFrame,
                   country: str = PREFERRED_COUNTRY) -> DataFrame:
    """The final panel: one row per company, model, reply row and owner slot."""
    return format_with_lookups(cells, first_company_names(firm_years), name_id_dictionary(ownership_names), country)


def format_panel(response_log: DataFrame, firm_years: DataFrame, ownership_names: DataFrame,
                 country: str = PREFERRED_COUNTRY) -> DataFrame:
    """Newest structured reply of every register company, formatted."""
    cells = latest_reply_cells(response_log, complete_only=True)
    return format_replies(cells, firm_years, ownership_names, country)

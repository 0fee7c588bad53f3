"""Saved model replies: file names, envelopes, newest attempts, text and JSON tables.

Replies arrive as an append-only log of saved files.  A file name
``{ID}_{model}_{stage}.json`` keys each row; the newest save per key wins.
Bodies are parsed with Spark's Variant type, so every step stays a built-in
expression and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.cells import cell_json_text, cell_to_array, cell_to_long, parse_json
from stakegrid.schemas import INTEGER_CELLS, OWNER_CELLS, REPLY_COLUMNS, STAGE_STRUCTURE

# {company ID}_{model}_{stage}.json; ID and model hold no underscore.
FILE_NAME_PATTERN = r"^([^_]+)_([^_]+)_(websearch|json)\.json$"

KEY = ["BVD_ID", "model", "stage"]


def parse_file_names(log: DataFrame) -> DataFrame:
    """Keep log rows whose file name parses, adding ``BVD_ID``, ``model`` and ``stage``."""
    name = F.col("file_name")
    return (log.where(name.rlike(FILE_NAME_PATTERN))
            .withColumns({"BVD_ID": F.regexp_extract(name, FILE_NAME_PATTERN, 1),
                          "model": F.regexp_extract(name, FILE_NAME_PATTERN, 2),
                          "stage": F.regexp_extract(name, FILE_NAME_PATTERN, 3)}))


def envelope_ok(v: Column) -> Column:
    """The body is valid JSON whose ``response`` is an object."""
    return F.try_variant_get(v, "$.response", "struct<status:string>").isNotNull()


def response_scan(log: DataFrame) -> DataFrame:
    """Typed envelope rows of every parsed log row."""
    parsed = parse_file_names(log).withColumn("_v", parse_json("body"))
    v = F.col("_v")
    ok = envelope_ok(v)

    def field(path: str, dtype: str) -> Column:
        return F.when(ok, F.try_variant_get(v, path, dtype))

    return parsed.select(
        "log_id", "BVD_ID", "model", "stage", "saved_at",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        field("$.response.status", "string").alias("status"),
        field("$.response.created_at", "bigint").alias("created_at"),
        field("$.response.usage.input_tokens", "bigint").alias("input_tokens"),
        field("$.response.usage.cached_tokens", "bigint").alias("cached_tokens"),
        field("$.response.usage.output_tokens", "bigint").alias("output_tokens"),
        F.try_variant_get(v, "$.timestamp", "string").try_cast("timestamp_ntz").alias("envelope_ts"),
    )


def latest_responses(log: DataFrame) -> DataFrame:
    """The newest save per (BVD_ID, model, stage): greatest ``saved_at``, then ``log_id``.

    Only the key, ``saved_at`` and ``log_id`` enter the aggregation, so the
    bodies are never shuffled here and a hot key is reduced map-side.
    """
    order = F.struct("saved_at", "log_id")
    return (parse_file_names(log)
            .groupBy(*KEY)
            .agg(F.max_by("log_id", order).alias("log_id"),
                 F.max("saved_at").alias("saved_at"),
                 F.count(F.lit(1)).alias("attempts")))


def latest_bodies(log: DataFrame, stage: str | None = None) -> DataFrame:
    """Newest save per key with its body, optionally for one stage."""
    # Bodies of other stages are left out before the join, which may have to shuffle them.
    log = log if stage is None else log.where(F.col("file_name").endswith(f"_{stage}.json"))
    latest = latest_responses(log)
    if stage is not None:
        latest = latest.where(F.col("stage") == stage)
    return latest.join(log.select("log_id", "body"), "log_id")


def replies_of(log: DataFrame, companies: DataFrame, model: str, stage: str) -> DataFrame:
    """The log rows of ``companies`` (a ``BVD_ID`` column) for one model and stage."""
    wanted = parse_file_names(log).where((F.col("model") == F.lit(model)) & (F.col("stage") == F.lit(stage)))
    return wanted.join(companies.select("BVD_ID"), "BVD_ID", "left_semi").select(*log.columns)


def first_text(v: Column) -> Column:
    """``struct(item_pos, text)`` of the first output item whose first content element
    carries a ``text`` field; null when there is none."""
    items = F.try_variant_get(v, "$.response.output", "array<variant>")
    marked = F.transform(items, lambda x, i: F.struct(
        i.cast("bigint").alias("item_pos"),
        F.try_variant_get(x, "$.content[0].text", "variant").alias("t")))
    hits = F.filter(marked, lambda s: s["t"].isNotNull())
    return F.get(F.transform(hits, lambda hit: F.struct(
        hit["item_pos"].alias("item_pos"),
        F.when(~F.is_variant_null(hit["t"]),
               F.try_variant_get(hit["t"], "$", "string")).alias("text"))), 0)


def slot_text(v: Column) -> Column:
    """Text at the fixed position ``response.output[1].content[0].text``."""
    return F.try_variant_get(v, "$.response.output[1].content[0].text", "string")


def with_texts(replies: DataFrame) -> DataFrame:
    """Add ``item_pos``, ``first_text`` and ``slot_text`` from the ``body`` column."""
    parsed = replies.withColumn("_v", parse_json("body"))
    return (parsed.withColumns({"_first": first_text(F.col("_v")),
                                "slot_text": slot_text(F.col("_v")),
                                "envelope_ok": F.coalesce(envelope_ok(F.col("_v")), F.lit(False))})
            .withColumns({"item_pos": F.col("_first.item_pos"),
                          "first_text": F.col("_first.text")})
            .drop("_v", "_first"))


def with_reply_table(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse the JSON table in ``text_col`` in any of its three layouts.

    Adds ``layout`` and ``rows``: ``rows`` is an array of ``map<string, variant>``,
    one per table row in row order; ``layout`` is ``records`` (a list of
    objects), ``index`` (``{column: {index: value}}``, rows ordered by the
    integer index) or ``columns`` (``{column: [values]}``).  Invalid JSON,
    other shapes and tables without rows give null for both.

    Each step is its own projection, so the text is parsed once per row
    rather than once per use inside the lambdas below.
    """
    parsed = df.withColumn("_t", parse_json(text_col))
    shaped = parsed.withColumns({
        "_list": F.try_variant_get("_t", "$", "array<variant>"),
        "_map": F.try_variant_get("_t", "$", "map<string,variant>"),
    })
    lists = shaped.withColumns({
        "_rec_rows": F.transform("_list", lambda e: F.try_variant_get(e, "$", "map<string,variant>")),
        "_col_maps": F.transform_values("_map", lambda k, x: F.try_variant_get(x, "$", "map<string,variant>")),
        "_col_lists": F.transform_values("_map", lambda k, x: F.try_variant_get(x, "$", "array<variant>")),
    })
    has_cols = F.col("_map").isNotNull() & (F.size("_map") > 0)
    keyed = lists.withColumns({
        "_keys": F.array_distinct(F.flatten(F.transform(
            F.map_values("_col_maps"), lambda x: F.coalesce(F.map_keys(x), F.array().cast("array<string>"))))),
        "_sizes": F.transform(F.map_values("_col_lists"), lambda a: F.size(a)),
        "_rec_ok": (F.col("_list").isNotNull() & (F.size("_list") > 0)
                    & F.forall("_rec_rows", lambda r: r.isNotNull())),
        "_maps_ok": has_cols & F.forall(F.map_values("_col_maps"), lambda x: x.isNotNull()),
        "_lists_ok": has_cols & F.forall(F.map_values("_col_lists"), lambda a: a.isNotNull()),
    })
    n = F.array_max("_sizes")
    checked = keyed.withColumns({
        "_idx_ok": (F.col("_maps_ok") & (F.size("_keys") > 0)
                    & F.forall("_keys", lambda k: k.rlike(r"^[+-]?[0-9]+$") & k.try_cast("bigint").isNotNull())),
        "_col_ok": F.col("_lists_ok") & (n == F.array_min("_sizes")) & (n > 0),
        "_n": n,
    })
    layout = (F.when(F.col("_rec_ok"), F.lit("records")).when(F.col("_idx_ok"), F.lit("index"))
              .when(F.col("_col_ok"), F.lit("columns")))
    ordered_keys = F.transform(
        F.array_sort(F.transform("_keys", lambda k: F.struct(k.try_cast("bigint").alias("n"), k.alias("k")))),
        lambda s: s["k"])
    idx_rows = F.transform(ordered_keys, lambda k: F.transform_values(
        "_col_maps", lambda c, m: F.try_element_at(m, k)))
    col_rows = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.transform_values(
        "_col_lists", lambda c, a: F.get(a, i)))
    rows = (F.when(F.col("_rec_ok"), F.col("_rec_rows")).when(F.col("_idx_ok"), idx_rows)
            .when(F.col("_col_ok"), col_rows))
    temps = ["_t", "_list", "_map", "_rec_rows", "_col_maps", "_col_lists", "_keys", "_sizes",
             "_rec_ok", "_maps_ok", "_lists_ok", "_idx_ok", "_col_ok", "_n"]
    return checked.withColumns({"layout": layout, "rows": rows}).drop(*temps)


def missing_columns(rows: Column, columns=REPLY_COLUMNS) -> Column:
    """Sorted names of ``columns`` that no row of the table carries."""
    wanted = F.array(*[F.lit(c) for c in columns])
    return F.array_sort(F.filter(wanted, lambda c: ~F.exists(rows, lambda r: F.map_contains_key(r, c))))


def parse_tables(replies: DataFrame) -> DataFrame:
    """Per reply: ``text`` (fixed slot, else first text), ``layout``, ``rows``, ``missing_columns``."""
    texts = with_texts(replies).withColumn("text", F.coalesce("slot_text", "first_text"))
    tables = with_reply_table(texts, "text")
    return tables.withColumn("missing_columns",
                             F.when(F.col("layout").isNotNull(), missing_columns(F.col("rows"))))


def reply_cells(tables: DataFrame, complete_only: bool = False) -> DataFrame:
    """One row per table row: ``row_pos`` and the eleven reply cells as Variant (null if absent).

    With ``complete_only``, tables lacking one of the eleven columns give no rows.
    The explode is an outer one filtered on its own output: a plain explode
    lets the optimizer copy the whole parse into a filter below the join with
    the log, where it would run on every stored body instead of the newest.
    """
    keep = [c for c in ("BVD_ID", "model", "stage", "log_id", "saved_at", "layout", "missing_columns")
            if c in tables.columns]
    usable = F.col("layout").isNotNull()
    if complete_only:
        usable = usable & (F.size("missing_columns") == 0)
    exploded = (tables.select(*keep, F.posexplode_outer(F.when(usable, F.col("rows"))).alias("row_pos", "_row"))
                .where(F.col("_row").isNotNull()))
    return (exploded.withColumn("row_pos", F.col("row_pos").cast("bigint"))
            .withColumns({c: F.try_element_at(F.col("_row"), F.lit(c)) for c in REPLY_COLUMNS})
            .drop("_row"))


def latest_reply_cells(log: DataFrame, complete_only: bool = False) -> DataFrame:
    """Cells of every row of every newest structured reply."""
    return reply_cells(parse_tables(latest_bodies(log, STAGE_STRUCTURE)), complete_only)


def cells_as_json_text(cells: DataFrame) -> DataFrame:
    """The eleven cells as compact JSON text."""
    return cells.withColumns({c: cell_json_text(F.col(c)) for c in REPLY_COLUMNS})


def owner_cells_to_arrays(cells: DataFrame) -> DataFrame:
    """The five owner cells as ``array<string>``: lists kept, scalars wrapped, null as ``[null]``."""
    return cells.withColumns({c: cell_to_array(F.col(c)) for c in OWNER_CELLS})


def integer_cells_to_long(cells: DataFrame) -> DataFrame:
    """``year``, ``establishment_year`` and ``JV`` as nullable bigint."""
    return cells.withColumns({c: cell_to_long(F.col(c)) for c in INTEGER_CELLS})


def cyclic_explode(df: DataFrame, columns=OWNER_CELLS) -> DataFrame:
    """One row per owner slot: repeat shorter lists cyclically to the longest length.

    ``[a, b, c]`` with ``[x, y]`` gives ``(a, x), (b, y), (c, x)``; an empty list
    gives null; with all lists empty one row remains.  ``owner_pos`` numbers the slots.
    """
    n = F.greatest(F.lit(1), *[F.size(F.col(c)) for c in columns])
    # n >= 1, so the outer explode yields the same rows and infers no pushed-down filter.
    slots = df.withColumn("owner_pos", F.explode_outer(F.sequence(F.lit(0), n - 1)))
    i = F.col("owner_pos")
    return slots.withColumns({
        c: F.when(F.size(F.col(c)) > 0, F.get(F.col(c), F.try_mod(i, F.size(F.col(c)))))
        for c in columns
    }).withColumn("owner_pos", i.cast("bigint"))

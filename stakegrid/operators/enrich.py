"""Model enrichment: requests built from the registers, calls made on the executors.

The language-model client is supplied by the user as a factory that is
pickled to the executors; each task builds one client and sends its rows'
requests one by one.  Credentials belong inside the factory (read on the
executor), never in a column.  Calls are paid, so the task saves every reply
in a journal before it makes the next call.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.functions.plan import where_not_null
from stakegrid.operators.journal import Journal
from stakegrid.operators.master import build_master, company_context_json, register_rows
from stakegrid.operators.names import first_company_names
from stakegrid.operators.progress import pending_companies
from stakegrid.operators.replies import latest_bodies, replies_of, with_texts
from stakegrid.schemas import (
    DEFAULT_MODEL, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, REPLY_COLUMNS, RESEARCH_FIELDS,
    STAGE_RESEARCH, STAGE_STRUCTURE,
)
from stakegrid.session import materialize


class ModelClient(Protocol):
    """What a model client does: answer one request with a response object.

    ``tool`` is ``"web_search"`` for research and ``"code_interpreter"`` for
    structuring.  The returned mapping is the service's response object (with
    ``output`` items and ``usage`` token counts); raising marks the call failed.
    """

    def respond(self, model: str, prompt: str, tool: str) -> dict[str, Any]: ...


TOOLS = {STAGE_RESEARCH: "web_search", STAGE_STRUCTURE: "code_interpreter"}

CALL_RESULT = T.StructType([
    T.StructField("BVD_ID", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def research_prompt(company_name: F.Column, international_name: F.Column) -> F.Column:
    """The research request for one company: its two register names and the fields wanted."""
    fields = ", ".join(RESEARCH_FIELDS)
    template = (
        "Research the ownership history of the company registered as \"%s\" "
        "(international name \"%s\") for every year from "
        f"{PANEL_FIRST_YEAR} to {PANEL_LAST_YEAR}. For each year report: {fields}. "
        "Give the company's names as they were in each year. "
        "A parent company is a direct owner; where several firms own the company together, list every one. "
        "The global ultimate owner (GUO) of a joint venture is the partner with the larger share; "
        "if two partners hold half each, give both. JV is 1 for a joint venture and 0 otherwise. "
        "Write ownership periods as years only, for example 1988-2004 or 2001-2015+, even where they begin "
        f"before {PANEL_FIRST_YEAR} or end after {PANEL_LAST_YEAR}. "
        "A firm's country is that of its headquarters. List the web addresses you relied on as sources."
    )
    return F.format_string(template, company_name, international_name)


def structure_prompt(research_text: F.Column, context: F.Column) -> F.Column:
    """The structuring request: the research text and register context, asking for a JSON table."""
    columns = ", ".join(REPLY_COLUMNS)
    template = (
        "Turn the research below into one JSON table with one row per year from "
        f"{PANEL_FIRST_YEAR} to {PANEL_LAST_YEAR} and exactly these columns: {columns}. "
        "Wherever the register context names the company or one of its owners, spell that name exactly as "
        "the context does, because names are looked up by their spelling. "
        "If a year has several owners, write their names, countries and ownership periods as lists in the "
        "same order. Reply with the JSON table only, without comments or code.\n\n"
        "Research:\n%s\n\nRegister context (JSON records):\n%s"
    )
    return F.format_string(template, research_text, F.coalesce(context, F.lit("null")))


def research_requests(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                      model: str = DEFAULT_MODEL) -> DataFrame:
    """One research request per pending company without a stored research reply."""
    pending = pending_companies(firm_years, response_log, panel_files, model)
    todo = pending.where(~F.col("done") & ~F.col("has_research")).select("BVD_ID")
    return research_requests_for(todo, firm_years, model)


def research_requests_for(companies: DataFrame, firm_years: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One research request per company of ``companies`` (a ``BVD_ID`` column)."""
    todo = companies.select("BVD_ID").distinct().withColumn("model", F.lit(model))
    names = first_company_names(firm_years).select(
        "BVD_ID", F.coalesce("company_name", F.lit("")).alias("company_name"),
        F.coalesce("company_international_name", F.lit("")).alias("company_international_name"))
    req = todo.join(names, "BVD_ID")
    return req.withColumn("prompt", research_prompt(F.col("company_name"), F.col("company_international_name")))


def structure_requests(firm_years: DataFrame, control_years: DataFrame, response_log: DataFrame,
                       panel_files: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One structuring request per pending company with research and no structured reply."""
    pending = pending_companies(firm_years, response_log, panel_files, model)
    todo = pending.where(~F.col("done") & F.col("has_research") & ~F.col("has_structure")).select("BVD_ID")
    return structure_requests_for(todo, firm_years, control_years, response_log, model)


def structure_requests_for(companies: DataFrame, firm_years: DataFrame, control_years: DataFrame,
                           response_log: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One structuring request per company of ``companies`` whose newest research reply has text."""
    # The branches below read these ids; the log and both registers are cut down to them first.
    todo = materialize(companies.select("BVD_ID").distinct(), "companies")
    replies = latest_bodies(replies_of(response_log, todo, model, STAGE_RESEARCH), STAGE_RESEARCH)
    research = where_not_null(with_texts(replies).select(
        "BVD_ID", F.col("log_id").alias("research_log_id"), F.col("first_text").alias("research_text")), "research_text")
    master = build_master(register_rows(firm_years, todo), register_rows(control_years, todo))
    context = company_context_json(master).select("BVD_ID", "context")
    req = todo.join(research, "BVD_ID").join(context, "BVD_ID", "left")
    return req.select("BVD_ID", F.lit(model).alias("model"), "research_log_id", "research_text", "context",
                      structure_prompt(F.col("research_text"), F.col("context")).alias("prompt"))


def _call_partition(batches: Iterator[pd.DataFrame], client_factory: Callable[[], ModelClient],
                    stage: str, journal_dir: str) -> Iterator[pd.DataFrame]:
    client, journal = None, Journal(journal_dir)
    tool = TOOLS[stage]
    for batch in batches:
        out = []
        for bvd_id, model, prompt in zip(batch["BVD_ID"], batch["model"], batch["prompt"]):
            started = time.monotonic()
            reply, error = journal.find(bvd_id, model, stage, prompt), None
            if reply is None:
                try:
                    if client is None:
                        client = client_factory()
                    answer = client.respond(model, prompt, tool)
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                saved = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                reply = {"BVD_ID": bvd_id, "model": model, "stage": stage, "saved_at": saved.isoformat(timespec="microseconds"),
                         "response": None, "elapsed_s": time.monotonic() - started}
                if error is None:
                    reply["response"] = json.dumps({"timestamp": saved.isoformat(), "response": answer}, indent=4)
                    # An answer is paid for: it is saved before the next call.
                    journal.save(reply, bvd_id, model, stage, prompt)
            out.append(reply | {"saved_at": dt.datetime.fromisoformat(reply["saved_at"]), "error": error})
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in CALL_RESULT.fields])


def call_model(requests: DataFrame, client_factory: Callable[[], ModelClient], stage: str, journal_dir: str,
               parallelism: int | None = None) -> DataFrame:
    """Send each request (``BVD_ID``, ``model``, ``prompt``) to the model; one row per call.

    ``parallelism`` partitions cap how many calls run at once.  Replies are saved one by one below
    ``journal_dir``, which all machines share; a request answered there is not sent again, so the
    result can be computed again without paying twice.  A failed call has ``error`` set and no
    ``response``, and is sent again.
    """
    spark = requests.sparkSession
    k = parallelism or spark.sparkContext.defaultParallelism
    return (requests.select("BVD_ID", "model", "prompt").repartition(k, "BVD_ID")
            .mapInPandas(lambda it: _call_partition(it, client_factory, stage, journal_dir), CALL_RESULT))

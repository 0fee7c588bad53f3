"""Work selection, refresh requests, costs and the resumable enrichment run."""

import datetime as dt
import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stakegrid.operators import progress, retries
from stakegrid.plans import enrich_jobs
from stakegrid.schemas import CALL_LOG, CONTROL_YEARS, OWNERSHIP_NAMES
from stakegrid.schemas import FIRM_YEARS, PANEL_FILES, REFRESH_REQUESTS, RESPONSE_LOG


def firms(spark, ids):
    return spark.createDataFrame([(i, b, "", None, 2000, f"Name {b}", "", "", "", "")
                                  for i, b in enumerate(ids)], FIRM_YEARS)


def test_limit_counts_only_unfinished_companies(spark):
    f = firms(spark, ["A", "B", "C", "D", "E", "", "b"])
    panels = spark.createDataFrame([(1, "A_gpt-5_panel.csv", dt.datetime(2026, 1, 1), ""),
                                    (2, "C_gpt-5_panel.csv", dt.datetime(2026, 1, 1), ""),
                                    (3, "B_gpt-5-mini_panel.csv", dt.datetime(2026, 1, 1), "")], PANEL_FILES)
    log = spark.createDataFrame([(1, "B_gpt-5_websearch.json", dt.datetime(2026, 1, 1), "broken")], RESPONSE_LOG)
    top = progress.limit_new_companies(f, log, panels, "gpt-5", 3).orderBy("rank").collect()
    assert [(r["BVD_ID"], r["rank"]) for r in top] == [("B", 1), ("D", 2), ("E", 3)]
    plan = {r["BVD_ID"]: r for r in progress.incremental_plan(f, log, panels, "gpt-5", None).collect()}
    assert set(plan) == {"B", "D", "E", "b"}
    assert plan["B"]["needs_research"] is False and plan["B"]["needs_structure"] is True
    assert plan["D"]["done_count"] == 2 and plan["D"]["all_count"] == 6
    with pytest.raises(ValueError):
        progress.limit_new_companies(f, log, panels, "gpt-5", -1)
    assert progress.limit_new_companies(f, log, panels, "gpt-5", 0).count() == 0


def test_refresh_requests(spark):
    f = firms(spark, ["A", "B"])
    t = dt.datetime(2026, 1, 1)
    req = spark.createDataFrame([(1, "A", None, " Format", t), (2, "A", None, "json", t + dt.timedelta(days=1)),
                                 (3, "B", "gpt-5-mini", "nonsense", t), (4, "Z", None, "websearch", t),
                                 (5, "a", None, "websearch", t)], REFRESH_REQUESTS)
    got = {(r["BVD_ID"], r["model"]): r for r in progress.refresh_companies(req, f).collect()}
    assert set(got) == {("A", "gpt-5")}
    a = got[("A", "gpt-5")]
    assert (a["stage"], a["redo_research"], a["redo_structure"], a["redo_format"]) == ("json", False, True, True)
    assert a["last_requested_at"] == t + dt.timedelta(days=1)
    reasons = {r["request_id"]: r["reason"] for r in progress.rejected_refresh_requests(req, f).collect()}
    assert reasons == {3: "bad_stage", 4: "unknown_company", 5: "unknown_company"}


# The model class below is shipped to the executors with the test module itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TinyModel:
    """Answers with made-up text for the test; structured replies are complete tables."""

    def respond(self, model, prompt, tool):
        if tool == "web_search":
            text = "made-up research notes"
        else:
            text = json.dumps([{c: (1995 if c == "year" else "x") for c in
                                ("year", "company_name", "company_international_name", "establishment_year",
                                 "parent_company_name_orbis", "parent_company_country", "JV", "GUO",
                                 "GUO_country", "parent_company_ownership_years", "sources")}])
        return {"output": [{"type": "message", "content": [{"type": "output_text", "text": text}]}],
                "usage": {"input_tokens": 1, "output_tokens": 1}}


def test_incremental_run_resumes_and_repeats_no_calls(spark, scratch):
    folder = f"{scratch}/tables"
    firms(spark, ["A", "B", "C"]).write.parquet(f"{folder}/firm_years.parquet")
    spark.createDataFrame([], "src_row bigint, bvd_id_number string, controlling_bvd_id string, "
                              "year_of_control bigint, Orbis_controlling_name string, controlling_firm_name string, "
                              "start_year bigint, end_year bigint").write.parquet(f"{folder}/control_years.parquet")
    spark.createDataFrame([], "src_row bigint, bvd_id_number string, CompanyName string, controlling_bvd_id string, "
                              "Orbis_controlling_name string").write.parquet(f"{folder}/ownership_names.parquet")
    spark.createDataFrame([], RESPONSE_LOG).write.parquet(f"{folder}/response_log.parquet")
    spark.createDataFrame([], PANEL_FILES).write.parquet(f"{folder}/panel_files.parquet")
    state = f"{scratch}/state"
    first = enrich_jobs.incremental_run(spark, folder, TinyModel, state, limit=2, parallelism=2)
    assert sorted(r["BVD_ID"] for r in first.collect()) == ["A", "B"]
    assert first.agg(F.sum("calls")).first()[0] == 4
    second = enrich_jobs.incremental_run(spark, folder, TinyModel, state, limit=5, parallelism=2)
    assert [(r["BVD_ID"], r["calls"], r["panel_rows"]) for r in second.collect()] == [("C", 2, 1)]
    third = enrich_jobs.incremental_run(spark, folder, TinyModel, state, limit=5, parallelism=2)
    assert third.count() == 0

    # A refresh forces a finished company through the requested stages again.
    t = dt.datetime(2026, 2, 1)
    spark.createDataFrame([(1, "B", None, " JSON", t), (2, "B", None, "format", t), (3, "Q", None, "json", t)],
                          REFRESH_REQUESTS).write.parquet(f"{folder}/refresh_requests.parquet")
    redo = enrich_jobs.refresh_run(spark, folder, TinyModel, state, parallelism=2).collect()
    assert [(r["BVD_ID"], r["calls"], r["panel_rows"]) for r in redo] == [("B", 1, 1)]
    state_tables = enrich_jobs.RunState(spark, folder, state)
    stored = state_tables.reply_log().where(F.col("file_name") == "B_gpt-5_json.json").count()
    assert stored == 2


class CountedModel(TinyModel):
    """Leaves a file for each answer; kills its own process before a task's fourth call until told otherwise."""

    def __init__(self, folder, kills):
        self.folder, self.kills, self.answers = folder, kills, 0

    def respond(self, model, prompt, tool):
        if self.kills and self.answers == 3:
            os._exit(1)
        if prompt == "C5":
            raise TimeoutError("made-up timeout for the test")
        self.answers += 1
        with open(f"{self.folder}/{prompt}-{os.getpid()}-{self.answers}", "w"):
            return super().respond(model, prompt, tool)


def test_a_killed_run_pays_no_answer_twice(spark, scratch):
    ids = [f"C{i}" for i in range(12)]
    requests = spark.createDataFrame([(i, "gpt-5", i) for i in ids], "BVD_ID string, model string, prompt string")
    answers, state_dir = tempfile.mkdtemp(), f"{scratch}/state"
    state = enrich_jobs.RunState(spark, scratch, state_dir)
    with pytest.raises(Exception, match="exited|crashed"):
        enrich_jobs.run_stage(state, requests, lambda: CountedModel(answers, True), "websearch", 1)
    assert len(os.listdir(answers)) == 3
    # The next run takes the saved replies over and asks only for the others.
    state = enrich_jobs.RunState(spark, scratch, state_dir)
    stored = enrich_jobs.read_replies(spark, state.replies_path)
    assert stored.count() == 3
    rest = requests.join(stored, "BVD_ID", "left_anti")
    attempts = enrich_jobs.run_stage(state, rest, lambda: CountedModel(answers, False), "websearch", 2).collect()
    assert len(attempts) == 9 and [r.BVD_ID for r in attempts if r.error] == ["C5"]
    assert sorted(name.split("-")[0] for name in os.listdir(answers)) == sorted(set(ids) - {"C5"})
    assert enrich_jobs.read_replies(spark, state.replies_path).count() == 11
    assert state.call_log().count() == 1


def test_a_repeated_task_reads_its_saved_replies(spark, scratch):
    requests = spark.createDataFrame([(f"C{i}", "gpt-5", f"C{i}") for i in range(4)], "BVD_ID string, model string, prompt string")
    answers = tempfile.mkdtemp()
    calls = enrich_jobs.enrich.call_model(requests, lambda: CountedModel(answers, False), "websearch", f"{scratch}/journal", 2)
    once, again = ({(r.BVD_ID, r.saved_at, r.response) for r in calls.collect()} for _ in range(2))
    assert once == again and len(os.listdir(answers)) == 4


class FailingModel(TinyModel):
    def respond(self, model, prompt, tool):
        if '"Name A"' in prompt:
            raise TimeoutError("made-up timeout for the test")
        return super().respond(model, prompt, tool)


def test_companies_that_keep_failing_are_passed_over(spark, scratch):
    folder = f"{scratch}/tables"
    firms(spark, ["A", "B"]).write.parquet(f"{folder}/firm_years.parquet")
    for name, schema in {"control_years": CONTROL_YEARS, "ownership_names": OWNERSHIP_NAMES, "panel_files": PANEL_FILES,
                         "response_log": RESPONSE_LOG}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    chosen = [[r.BVD_ID for r in enrich_jobs.incremental_run(
        spark, folder, FailingModel, f"{scratch}/state", limit=1, parallelism=1, attempts=2).collect()] for _ in range(4)]
    assert chosen == [["A"], ["A"], ["B"], []]
    assert [r.BVD_ID for r in spark.read.parquet(f"{scratch}/state/given_up").collect()] == ["A"]


def test_only_replies_of_unfinished_register_companies_are_judged(spark, monkeypatch):
    judged, judge, at = [], retries.with_failure_reason, dt.datetime(2026, 3, 1)

    def watched(replies):
        judged.extend(row.log_id for row in replies.collect())
        return judge(replies)

    monkeypatch.setattr(retries, "with_failure_reason", watched)
    # Made up for the test: A has its panel, Q is not in the register.
    log = spark.createDataFrame([(i, f"{c}_gpt-5_json.json", at, "broken") for i, c in enumerate("ABQ")], RESPONSE_LOG)
    panels = spark.createDataFrame([(1, "A_gpt-5_panel.csv", at, "")], PANEL_FILES)
    plan = retries.call_retry_plan(firms(spark, ["A", "B"]), log, panels, spark.createDataFrame([], CALL_LOG)).collect()
    assert [(row.BVD_ID, row.last_error) for row in plan] == [("B", "bad_envelope")]
    assert judged == [1]

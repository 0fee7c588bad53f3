"""Stale replies, expected costs and the run that fits a budget, on cases worked out by hand and on all tables."""

import datetime as dt
import json

import pytest

from stakegrid.operators import budget, retries
from stakegrid.schemas import CALL_LOG, FIRM_YEARS, MODEL_RATES, PANEL_FILES, REPLY_COLUMNS, RESPONSE_LOG

START = dt.datetime(2026, 3, 1)
TABLE = json.dumps([dict.fromkeys(REPLY_COLUMNS, 1995)])


def body(text, tokens=100):
    """A stored reply; its text is made up for the test."""
    output = [{"type": "reasoning"}, {"type": "message", "content": [{"text": text}]}]
    return json.dumps({"response": {"output": output, "usage": {"input_tokens": tokens, "output_tokens": 0}}})


def log_of(spark, *entries):
    return spark.createDataFrame([(i, f"{key}.json", START + dt.timedelta(hours=i), text)
                                  for i, (key, text) in enumerate(entries)], RESPONSE_LOG)


def register(spark, *companies):
    return spark.createDataFrame([(i, company, None, None, 1995, name, other, None, None, None)
                                  for i, (company, name, other) in enumerate(companies)], FIRM_YEARS)


def calls(spark, *rows):
    """(company, stage, hash, names, research_log_id, log_id, error), in order of time."""
    return spark.createDataFrame(
        [(i, company, "m", stage, START + dt.timedelta(hours=i), prompt, *names, research, log_id, error)
         for i, (company, stage, prompt, names, research, log_id, error) in enumerate(rows)], CALL_LOG)


def test_each_reason_for_a_stale_reply(spark):
    log = log_of(spark, ("C1_m_websearch", ""), ("C1_m_json", ""), ("C2_m_websearch", ""), ("C2_m_websearch", ""),
                 ("C2_m_json", ""), ("C3_m_json", ""), ("C4_m_websearch", ""), ("C5_m_websearch", ""))
    firms = register(spark, ("C1", "One", ""), ("C2", "Two", "TWO"), ("C4", "Four", "FOUR"))
    none = (None, None)
    made = calls(spark,
                 ("C1", "websearch", "new", ("One", None), None, 0, None), ("C1", "json", "j", none, 0, 1, None),
                 ("C2", "websearch", "new", ("Two", "Two"), None, 3, None), ("C2", "json", "j", none, 2, 4, None),
                 ("C5", "websearch", "old", ("Gone", ""), None, 7, None), ("C4", "websearch", "old", ("Four", "FOUR"), None, 6, None),
                 ("C9", "websearch", "new", none, None, None, "x"), ("C9", "json", "j", none, None, None, "x"))
    found = {(r.BVD_ID, r.stage): r.reasons for r in retries.stale_replies(log, made, firms).collect()}
    assert found == {("C2", "websearch"): ["names"], ("C2", "json"): ["research"], ("C3", "json"): ["unlogged"],
                     ("C4", "websearch"): ["instructions"], ("C5", "websearch"): ["instructions"]}


@pytest.fixture(scope="module")
def costs_of(spark):
    log = log_of(spark, ("C1_m_websearch", body("a")), ("C1_m_websearch", body("b")), ("C2_m_websearch", body("c")),
                 ("C3_m_websearch", body(None)), ("C1_m_json", body("no table")), ("C4_m_json", body(TABLE, 7)),
                 ("C5_m_websearch", body("d")), ("C5_m_json", body(TABLE, 8)), ("C1_other_json", body(TABLE)), ("C9_x_json", body(TABLE)))
    firms = register(spark, *[(f"C{i}", "N", "N") for i in range(1, 8)])
    panels = spark.createDataFrame([(1, "C7_m_panel.csv", START, "")], PANEL_FILES)
    rates = spark.createDataFrame([("m", 10, 1, 20), ("none", 1, 1, 1)], MODEL_RATES)
    def run(model):
        progress = budget.ModelProgress(firms, log, panels, model)
        return progress, rates
    return run


def test_expected_cost_carries_failed_and_repeated_calls(costs_of):
    cost = lambda model: {r.stage: tuple(r)[1:] for r in budget.remaining_cost(*costs_of(model)).collect()}
    # Research: five calls of 1,000 for three usable replies; C3, C4 and C6 have none.
    assert cost("m") == {"websearch": (3, 5000, 5000 / 3, 3, 5000.0), "json": (2, 1150, 575.0, 5, 2875.0)}
    assert cost("x") == {"websearch": (0, None, None, 7, None), "json": (1, None, None, 7, None)}
    assert cost("none") == {"websearch": (0, 0, None, 7, None), "json": (0, 0, None, 7, None)}


def test_run_plan_stays_within_the_budget(spark, costs_of):
    none = (None, None)
    failed = calls(spark, ("C6", "websearch", "h", none, None, None, "x"), ("C6", "websearch", "h", none, None, None, None),
                   ("C2", "websearch", "h", none, None, None, "x"), ("C3", "websearch", "h", none, None, None, ""))
    plan = {r.BVD_ID: tuple(r)[1:] for r in budget.budget_run_plan(*costs_of("m"), failed, 3_500, 3).collect()}
    assert plan == {
        "C2": (["json"], 0, 575, "call", 575), "C4": (["websearch", "json"], 0, 2242, "call", 2817),
        "C1": (["json"], 1, 575, "call", 3392), "C3": (["websearch", "json"], 2, 2242, "later", 5634),
        "C6": (["websearch", "json"], 2, 2242, "later", 7876), "C5": ([], 0, 0, "format", None)}
    strict = {r.BVD_ID: r.decision for r in budget.budget_run_plan(*costs_of("m"), failed, 10**6, 2).collect()}
    assert strict == {"C1": "call", "C2": "call", "C3": "given_up", "C4": "call", "C5": "format", "C6": "given_up"}
    unpriced = budget.budget_run_plan(*costs_of("x"), failed, 10**6, 3).collect()
    assert {r.decision for r in unpriced} == {"unpriced"} and {r.total_nano for r in unpriced} == {None}

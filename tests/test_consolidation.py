"""The incrementally consolidated panel against a full run."""

import datetime as dt

from pyspark.sql import functions as F

from stakegrid.operators.panel_versions import written_files
from stakegrid.plans import consolidation, panel_jobs
from stakegrid.schemas import PANEL_COLUMNS, PANEL_FILES, REFRESHED_PANELS
from stakegrid.sources.tables import Tables

HEADER = "BVD_ID,year,GUO\n"


def test_only_newer_files_are_parsed(spark, scratch):
    at = lambda day: dt.datetime(2026, 1, day)
    first = spark.createDataFrame(
        [(1, "A_m_panel.csv", at(1), HEADER + "A,1995,Old\n"), (2, "B_m_panel.csv", at(5), HEADER + "B,1995,Kept\nB,1995,Kept\n"),
         (3, "C_m_panel.csv", at(1), HEADER + "C,1995,Gone\n"), (4, "D_m_panel.csv", at(1), HEADER + "D,1995,Tie\n")], PANEL_FILES)
    later = spark.createDataFrame(
        [(1, "A_m_panel.csv", at(2), HEADER + "A,1995,New\n", "r", "v"), (2, "B_m_panel.csv", at(4), HEADER + "B,1995,Late\n", "r", "v"),
         (3, "C_m_panel.csv", at(2), HEADER, "r", "v"), (4, "D_m_panel.csv", at(1), HEADER + "D,1995,Wins\n", "r", "v")], REFRESHED_PANELS)
    path, both = f"{scratch}/panel", written_files(first, later)
    parsed = [consolidation.consolidate_update(files, path) for files in (both.where("not refreshed"), both, both)]
    assert parsed == [4, 3, 0]
    found = consolidation.consolidated_panel(spark, path).select("GUO", "run", "file_id", "line").collect()
    assert sorted(map(tuple, found)) == [("Kept", 1, 2, 1), ("Kept", 1, 2, 2), ("New", 2, 1, 1), ("Wins", 2, 4, 1)]
    # One run over everything gives the same rows.
    assert consolidation.consolidate_update(both, f"{scratch}/at-once") == 4
    at_once = consolidation.consolidated_panel(spark, f"{scratch}/at-once").drop("run")
    assert sorted(map(str, at_once.collect())) == sorted(map(str, consolidation.consolidated_panel(spark, path).drop("run").collect()))


def test_all_panels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = consolidation.update_after_refresh(spark, folder)
    refreshed = [r.file_name for r in Tables(spark, folder).refreshed_panels.select("file_name").distinct().collect()]
    company = F.concat("BVD_ID", F.lit("_gpt-5_panel.csv"))
    plain = lambda rows: sorted(map(str, rows.where(~company.isin(refreshed)).select(*PANEL_COLUMNS, "file_id", "line").collect()))
    assert plain(found) == plain(panel_jobs.consolidated_rows(spark, folder)) and found.where("run = 2").count() > 0


def test_a_new_dataset_starts_without_python_workers(spark, scratch, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a list would be passed on to Python workers")

    monkeypatch.setattr(type(spark), "createDataFrame", refuse)
    assert consolidation.merged_versions(spark, f"{scratch}/none").count() == 0

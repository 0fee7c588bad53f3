"""Jobs that read panel files do so without Python workers, whose memory would grow with the files."""

import pytest

from stakegrid.plans import consolidation, panel_jobs


@pytest.mark.parametrize("job", [
    panel_jobs.coverage_by_year,
    consolidation.update_after_refresh,
    panel_jobs.panel_union,
    panel_jobs.panel_sink,
    panel_jobs.guo_country_mix,
    panel_jobs.panel_diff,
])
def test_panel_files_are_read_without_python_workers(spark, data_dir, monkeypatch, job):
    def refuse(*_):
        raise AssertionError("a Python worker would start")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), name, refuse)
    assert job(spark, f"{data_dir}/sf0.001").count()

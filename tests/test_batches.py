"""Request files of an offline batch service: limits, whole prompts and the number of files."""

import math
from collections import defaultdict

import pytest

from stakegrid.operators import batches
from stakegrid.plans import batch_jobs, enrich_jobs


def check_files(rows, most_requests, most_bytes):
    files = defaultdict(list)
    for r in rows:
        if r["file"] is None:
            assert r["line"] is None and r["bytes"] > most_bytes
        else:
            files[r["file"]].append(r)
    for own in files.values():
        assert len(own) <= most_requests and sum(r["bytes"] for r in own) <= most_bytes
        assert sorted(r["line"] for r in own) == list(range(1, len(own) + 1))
    written = [r for own in files.values() for r in own]
    fullest = max(len(written) / most_requests, sum(r["bytes"] for r in written) / most_bytes)
    assert len(files) <= math.ceil(4 * fullest)


@pytest.mark.parametrize("most_requests, most_bytes", [(1_000, 10_000_000), (7, 20_000), (1, 5_000), (50, 2_600)])
def test_all_open_requests_are_in_files(spark, data_dir, most_requests, most_bytes):
    folder = f"{data_dir}/sf0.001"
    expected = {(r.BVD_ID, stage, r.prompt) for stage, job in
                [("websearch", enrich_jobs.research_prompts), ("json", enrich_jobs.structure_prompts)]
                for r in job(spark, folder).collect()}
    rows = batch_jobs.batch_request_files(spark, folder, most_requests=most_requests, most_bytes=most_bytes).collect()
    assert len(rows) == len(expected) and {(r.BVD_ID, r.stage, r.prompt) for r in rows} == expected
    assert all(r.request_id == f"{r.BVD_ID}_gpt-5_{r.stage}" for r in rows)
    check_files(rows, most_requests, most_bytes)


def test_odd_prompts_come_back_unchanged(spark, scratch):
    # Made-up prompts with line breaks, quotes, separators and characters outside the basic plane.
    prompts = ["a\nb\r\nc\n", " \u0085\t\"\\", "", "😀é\x00", "x" * 500, "  "]
    requests = spark.createDataFrame([(f"I_{i}", "m_1", "json", p) for i, p in enumerate(prompts)],
                                     "BVD_ID string, model string, stage string, prompt string")
    assigned = batches.assign_files(batches.request_lines(requests), 4, 300)
    batches.write_request_files(assigned, f"{scratch}/files")
    rows = [r.asDict() for r in batches.read_request_files(spark, f"{scratch}/files").collect()]
    assert {r["request_id"]: r["prompt"] for r in rows} == {
        f"I_{i}_m_1_json": p for i, p in enumerate(prompts) if len(p) < 300}
    check_files(rows, 4, 300)
    none = batches.assign_files(batches.request_lines(requests.limit(0)), 4, 300)
    batches.write_request_files(none, f"{scratch}/none")
    assert batches.read_request_files(spark, f"{scratch}/none").count() == 0

"""The master join, its audit and export order, and the helpers for positions and ranks."""
from pyspark.sql import functions as F
from stakegrid.operators import master
from stakegrid.schemas import CONTROL_YEARS, FIRM_YEARS


def registers(spark):
    # Register rows made up for the test, with blank IDs and a null year.
    firms = spark.createDataFrame([
        (1, "A", "", None, 2000, "Acme", "ACME", "t", "s", "listed"),
        (2, "", "", None, 2000, "Blank Co", "", "t", "s", "unlisted"),
        (3, "B", "", None, None, "Beta", "BETA", "t", "s", "listed"),
        (4, "C", "", None, 2001, "Gamma", "GAMMA", "t", "s", "listed"),
    ], FIRM_YEARS)
    control = spark.createDataFrame([
        (10, "A", "P1", 2000, "Parent One", "M/s Parent One", 1990, None),
        (11, "A", "P2", 2000, "Parent Two", "Parent 2", None, None),
        (12, "A", "P3", 2000, "", "unnamed", None, None),
        (13, "", "P4", 2000, "Blank Parent", "", None, None),
        (14, "B", "P5", None, "Null Year Parent", "", None, None),
    ], CONTROL_YEARS)
    return firms, control


def test_master_null_keys_match_and_fan_out(spark):
    firms, control = registers(spark)
    rows = master.build_master(firms, control).collect()
    pairs = sorted((r["firm_src_row"], r["control_src_row"]) for r in rows)
    assert pairs == sorted([(1, 10), (1, 11), (2, 13), (3, 14), (4, None)])
    blank = [r for r in rows if r["firm_src_row"] == 2][0]
    assert blank["BVD_ID"] is None and blank["parent_company_name_orbis"] == "Blank Parent"


def test_fanout_audit_sums_to_master(spark):
    firms, control = registers(spark)
    audit = master.fanout_audit(firms, control)
    assert audit.agg(F.sum("master_rows")).first()[0] == master.build_master(firms, control).count()


def test_context_json_keeps_nulls_and_order(spark):
    firms, control = registers(spark)
    ctx = {r["BVD_ID"]: r for r in master.company_context_json(master.build_master(firms, control)).collect()}
    import json
    doc = json.loads(ctx["A"]["context"])
    assert ctx["A"]["records"] == 2 and len(doc) == 2
    assert doc[0]["parent_company_ownership_years"] == "1990 - 0"
    assert doc[1]["parent_company_end_year_ownership"] is None
    assert None not in ctx

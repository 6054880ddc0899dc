"""Physical plans have the shape the design relies on."""

import pytest

from rivulet.plans import archive, enrichment


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_runs_without_python_and_prunes_the_scan(spark, small_dir):
    plan = _plan(enrichment.asof_attributes(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<seq:bigint,payload:string>" in plan


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(archive.sensor_history(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("query", [archive.upsert_measurements, archive.passthrough_job])
def test_keys_of_written_readings_are_not_broadcast(spark, small_dir, query):
    assert "Broadcast" not in _plan(query(spark, small_dir))

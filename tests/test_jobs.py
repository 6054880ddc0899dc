import tempfile

from pyspark.sql import functions as F

from rivulet.plans import archive, jobs, neighbourhood
from rivulet.testing import compare_frames


def _fresh_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_storage_job_replay_adds_nothing(spark, small_dir):
    root = _fresh_folder()
    first = {r["archive_table"]: r for r in jobs.run_storage_job(spark, small_dir, root).collect()}
    expected = {r["archive_table"]: r for r in archive.storage_job(spark, small_dir).collect()}
    for name in ("measurements", "parameters", "alarms"):
        assert first[name]["rows_added"] == expected[name]["rows_added"]
        assert first[name]["rows_before"] == expected[name]["rows_before"]
    second = {r["archive_table"]: r for r in jobs.run_storage_job(spark, small_dir, root).collect()}
    assert all(second[n]["rows_added"] == 0 for n in second)
    assert all(second[n]["rows_after"] == first[n]["rows_after"] for n in second)


def test_storage_job_fresh_starts_empty(spark, small_dir):
    root = _fresh_folder()
    jobs.run_storage_job(spark, small_dir, root)
    again = {r["archive_table"]: r for r in jobs.run_storage_job(spark, small_dir, root, fresh=True).collect()}
    assert again["measurements"]["rows_added"] > 0


def test_passthrough_upsert_is_last_writer_wins_and_idempotent(spark, small_dir):
    root, out = _fresh_folder(), _fresh_folder()
    table = jobs.run_passthrough_job(spark, small_dir, out, root).toPandas()
    expected = archive.passthrough_job(spark, small_dir).toPandas()
    assert not compare_frames(table[list(expected.columns)], expected)
    again = jobs.run_passthrough_job(spark, small_dir, _fresh_folder(), root).toPandas()
    assert not compare_frames(again[list(expected.columns)], expected)
    assert spark.read.json(f"{out}/topics/stamped").count() == spark.read.json(f"{out}/log").count()


def test_neighbor_job_outputs(spark, small_dir):
    out = _fresh_folder()
    alerts = jobs.run_neighbor_job(spark, small_dir, out)
    assert alerts.count() == neighbourhood.neighbor_job(spark, small_dir).count()
    published = spark.read.json(f"{out}/topics/alarms")
    assert published.count() == alerts.count()
    parsed = published.select(F.get_json_object("value", "$.n").alias("n"))
    assert parsed.filter(F.col("n").isNull()).count() == 0


def test_enrichment_job_outputs(spark, small_dir):
    out = _fresh_folder()
    enriched = jobs.run_enrichment_job(spark, small_dir, out)
    from rivulet.plans import enrichment

    assert not compare_frames(enriched.toPandas(), enrichment.enrichment_job(spark, small_dir).toPandas())
    assert spark.read.parquet(f"{out}/quarantine/packets").count() == archive_rejects(spark, small_dir)


def archive_rejects(spark, small_dir):
    from rivulet.plans import ingest

    return ingest.rejected_packets(spark, small_dir).count()


def test_snapshot_warm_start(spark, small_dir):
    from rivulet.plans import enrichment

    path = _fresh_folder() + "/snapshot"
    snap = jobs.write_attribute_snapshot(spark, small_dir, path)
    assert snap.count() == enrichment.attribute_snapshot(spark, small_dir).count()
    seeded = jobs.seed_attributes_from_snapshot(spark, small_dir, path)
    assert seeded.count() == enrichment.packet_readings(spark, small_dir).count()


def test_passthrough_stream_equals_batch(spark, small_dir):
    root, out = _fresh_folder(), _fresh_folder()
    table = jobs.run_passthrough_stream(spark, small_dir, out, root).toPandas()
    expected = archive.passthrough_job(spark, small_dir).toPandas()
    assert not compare_frames(table[list(expected.columns)], expected)

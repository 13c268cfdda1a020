import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import sensor_streams as ss
from tessera.streaming import sensors as S
from tests.oracle import assert_same_rows

CASES = [
    (ss.sensor_alert_stream, ss.SENSOR_ALERT_STREAM_SQL),
    (ss.sensor_alert_enrichment, ss.SENSOR_ALERT_ENRICHMENT_SQL),
    (ss.sensor_window_counts, ss.SENSOR_WINDOW_COUNTS_SQL),
    (ss.sensor_window_psi_stats, ss.SENSOR_WINDOW_PSI_STATS_SQL),
    (ss.sensor_stream_to_cells, ss.SENSOR_STREAM_TO_CELLS_SQL),
    (ss.pressure_episodes, ss.PRESSURE_EPISODES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_final_state_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_final_state_on_odd_rows(spark, tables_odd, job, sql):
    assert_same_rows(job(spark, tables_odd), tables_odd, sql)


def _split_table(spark, tables, pieces=4):
    """Rewrite the readings as several files so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="tessera-watched-", dir="/tmp")
    df = spark.read.parquet(os.path.join(tables, "sensor_readings.parquet"))
    df.repartition(pieces).write.mode("overwrite").parquet(f"{folder}/in")
    return f"{folder}/in", folder


def test_windows_do_not_depend_on_batches(spark, tables):
    watched, scratch = _split_table(spark, tables)
    q = S.window_job(spark, watched, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    partials = S.read_batches(spark, f"{scratch}/out")
    assert partials.select("batch_id").distinct().count() == 4
    assert_same_rows(S.window_counts(partials), tables, ss.SENSOR_WINDOW_COUNTS_SQL)
    assert_same_rows(S.window_psi_stats(partials), tables, ss.SENSOR_WINDOW_PSI_STATS_SQL)


def test_windows_of_a_batch_form_in_tasks_of_bounded_size(spark, monkeypatch):
    # Made-up readings of two pumps, before and after 1970, across the ends of several stretches.
    batch = spark.range(-400, 600).selectExpr(
        "concat('P', id % 2) AS resid", "concat('3/', id % 3, '/24') AS date", "timestamp_millis(id * 2999) AS arrival_ts", "nullif(id % 5, 0) * 1.0D AS psi")
    monkeypatch.setattr(S, "STRETCH_TASK_ROWS", 90)
    got = S.window_partials(batch)
    expected = batch.groupBy(F.window("arrival_ts", S.WINDOW, S.SLIDE).alias("w"), "resid", "date").agg(
        F.count(F.lit(1)), F.count("psi"), F.sum("psi"), F.min("psi"), F.max("psi")).select("w.*", "*").drop("w")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, expected.collect())))
    assert got.rdd.getNumPartitions() == 12


def test_alert_stream_restart_neither_loses_nor_repeats(spark, tables):
    watched, scratch = _split_table(spark, tables)
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    S.alert_job(spark, watched, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.schema(S.SENSOR_SCHEMA).parquet(out).count()
    S.alert_job(spark, watched, out, ckpt, max_files_per_trigger=1).awaitTermination()
    again = spark.read.schema(S.SENSOR_SCHEMA).parquet(out)
    assert again.count() == first
    assert_same_rows(again, tables, ss.SENSOR_ALERT_STREAM_SQL)


def test_batch_stats_cover_every_reading(spark, tables):
    stats = ss.sensor_batch_stats(spark, tables)
    assert "batch_id" in stats.columns
    expected = spark.read.parquet(os.path.join(tables, "sensor_readings.parquet")) \
        .select("resid", "date").distinct().count()
    assert stats.select("resid", "date").distinct().count() == expected


def test_cells_restart_is_idempotent(spark, tables):
    watched, scratch = _split_table(spark, tables, 3)
    out, ckpt = f"{scratch}/cells", f"{scratch}/ckpt"
    S.cells_job(spark, watched, out, ckpt, max_files_per_trigger=1).awaitTermination()
    n = S.read_batches(spark, out).count()
    S.cells_job(spark, watched, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert S.read_batches(spark, out).count() == n
    latest = S.latest_sensor_cells(S.read_batches(spark, out))
    assert_same_rows(latest.select("row_key", "family", "qualifier", "ts", "value"), tables,
                     ss.SENSOR_STREAM_TO_CELLS_SQL)
    assert latest.where(F.col("family") == "alert").where(F.col("value") >= 5.0).count() == 0


def test_cells_are_not_sorted_before_they_are_dealt_out(spark):
    cells = spark.range(10).selectExpr("concat('P', id % 3) AS row_key", "'data' AS family", "'psi' AS qualifier",
                                       "id div 6 AS ts", "-id * 1.0D AS value")
    latest = S.latest_sensor_cells(cells)
    above, below = latest._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
    assert sorted((r.row_key, r.ts, r.value) for r in latest.collect()) == [("P0", 1, -6.0), ("P1", 1, -7.0), ("P2", 1, -8.0)]


def test_watermarked_window_state_matches_sql(spark, tables):
    watched, scratch = _split_table(spark, tables, 3)
    out, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    S.window_state_job(spark, watched, out, ckpt, watermark="30 days", max_files_per_trigger=1).awaitTermination()
    S.window_state_job(spark, watched, out, ckpt, watermark="30 days", max_files_per_trigger=1).awaitTermination()
    current = S.current_windows(S.read_batches(spark, out))
    assert_same_rows(current.select("window_start", "window_end", "resid", "date", "readings"),
                     tables, ss.SENSOR_WINDOW_COUNTS_SQL)
    assert_same_rows(current.select("window_start", "window_end", "resid", "date", "max_psi", "min_psi",
                                    "avg_psi"), tables, ss.SENSOR_WINDOW_PSI_STATS_SQL)


def test_alert_stream_running_continuously(spark, tables):
    watched, scratch = _split_table(spark, tables, 2)
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    query = S.alert_job(spark, watched, out, ckpt, once=False, max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark.read.schema(S.SENSOR_SCHEMA).parquet(out), tables, ss.SENSOR_ALERT_STREAM_SQL)


def test_compacted_partials_give_the_same_windows(spark, tables):
    watched, scratch = _split_table(spark, tables, 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    S.window_job(spark, watched, out, ckpt, max_files_per_trigger=1).awaitTermination()
    compacted = S.compact_window_partials(spark, out, f"{scratch}/compact", through_batch=1)
    partials = S.partials_since_compaction(spark, compacted, out)
    assert_same_rows(S.window_counts(partials), tables, ss.SENSOR_WINDOW_COUNTS_SQL)
    assert_same_rows(S.window_psi_stats(partials), tables, ss.SENSOR_WINDOW_PSI_STATS_SQL)


def test_replayed_batch_counts_once(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="tessera-batches-", dir="/tmp") + "/sink"
    write = S._batch_writer(out, lambda batch: batch)
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    write(first, 0)
    write(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v int"), 1)
    write(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v int"), 1)  # the same batch, replayed
    rows = sorted((r.batch_id, r.k) for r in S.read_batches(spark, out).collect())
    assert rows == [(0, "a"), (1, "b"), (1, "c")]


def _copy_as_folder(spark, tables, rows=None):
    """The stream jobs' tables in a new place, readings as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="tessera-tables-", dir="/tmp")
    for name in ("pumps", "pump_maintenance", "sensor_readings", "sensor_files"):
        df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        df = df if rows is None else df.limit(rows)
        df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_folder_of_files_gives_what_a_single_file_gives(spark, tables_small):
    folder = _copy_as_folder(spark, tables_small)
    for job, sql in CASES:
        assert assert_same_rows(job(spark, folder), tables_small, sql) > 0
    assert ss.sensor_batch_stats(spark, folder).count() == ss.sensor_batch_stats(spark, tables_small).count()
    one, many = (ss.sensor_text_stream(spark, place) for place in (tables_small, folder))
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0 < one.count()


def test_an_empty_table_gives_no_rows(spark, tables_small):
    folder = _copy_as_folder(spark, tables_small, rows=0)
    for job in (*(c[0] for c in CASES), ss.sensor_batch_stats, ss.sensor_text_stream):
        assert job(spark, folder).count() == 0, job.__name__


def test_results_follow_the_table(spark, tables_small):
    folder = _copy_as_folder(spark, tables_small)
    before = ss.sensor_window_counts(spark, folder).agg(F.sum("readings")).first()[0]
    spark.read.parquet(os.path.join(tables_small, "sensor_readings.parquet")).write.mode("append").parquet(
        f"{folder}/sensor_readings.parquet")
    assert ss.sensor_window_counts(spark, folder).agg(F.sum("readings")).first()[0] == 2 * before


# Lines made up for the test: a heading, good readings and every kind of bad one.
TEXT_LINES = ["resid,date,time,hz,disp,flo,sedppm,psi,chlppm", "A,3/15/24,1:00,1, 2.5 ,3,4,4.9,6", "B,3/15/24,1:01,1,2,3,4,5e1,6,extra",
              "", "C,3/15/24,1:02,1,2,3,4,n/a,6", "D,3/15/24,1:03,1,2,3", "E ,3/15/24,1:04,-1,+2.,.3,4,5,6"]


def test_text_files_as_they_land(spark):
    folder = tempfile.mkdtemp(prefix="tessera-text-", dir="/tmp")
    os.mkdir(f"{folder}/in")
    for name, end in (("a", "\n"), ("b", "\r\n")):
        with open(f"{folder}/in/{name}.csv", "w", newline="") as file:
            file.write(end.join(TEXT_LINES) + (end if name == "b" else ""))
    for _ in range(2):  # a restart changes nothing
        S.text_job(spark, f"{folder}/in", f"{folder}/out", f"{folder}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = S.read_batches(spark, f"{folder}/out/readings", S.TEXT_SCHEMA)
    assert sorted((r["resid"], r["psi"]) for r in got.collect()) == [("A", 4.9)] * 2 + [("B", 50.0)] * 2 + [("E ", 5.0)] * 2
    assert S.read_batches(spark, f"{folder}/out/alerts", S.TEXT_SCHEMA).count() == 2
    assert S.read_batches(spark, f"{folder}/out/rejects", "path string, line string").count() == 8


def test_episodes_do_not_depend_on_batches_or_restarts(spark, tables):
    watched, scratch = _split_table(spark, tables)
    for _ in range(2):
        S.episode_job(spark, watched, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    partials = S.read_batches(spark, f"{scratch}/out", S.EPISODE_PARTIALS_SCHEMA)
    assert partials.select("batch_id").distinct().count() == 4
    assert_same_rows(S.pressure_episodes(partials), tables, ss.PRESSURE_EPISODES_SQL)


def test_late_alert_joins_two_episodes(spark):
    # Made-up readings: exactly six hours part two episodes, a repeated alert counts twice, two have no valid time.
    def batch(*times):
        return S.episode_partials(spark.createDataFrame([("P", "2/29/24", t, 4.0) for t in times],
                                                        "resid string, date string, time string, psi double"))

    def episodes(partials):
        rows = S.pressure_episodes(partials).selectExpr("date_format(started, 'H:mm')", "date_format(ended, 'H:mm')", "alerts")
        return sorted(map(tuple, rows.collect()))

    early = batch("1:00", "7:00", "7:00", "24:10", None)
    assert episodes(early) == [("1:00", "1:00", 1), ("7:00", "7:00", 2)]
    assert episodes(early.unionByName(batch("6:59"))) == [("1:00", "7:00", 4)]

"""Readers and folder-based job entry points, on files written by the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions import time_from_key, time_key
from tessera.functions.registry import register_pandas_function, register_sql_function
from tessera.operators import cells as C
from tessera.operators.pipe import pipe_rows
from tessera.plans import hourly, ledgers, trade_files, universities, voters, weather
from tessera.sources import sinks
from tessera.sources import text as T
from tests import landed_by_hand as ref


def _land(tables, kind):
    """Write the landed files of one kind into a new folder, as they would land."""
    folder = tempfile.mkdtemp(prefix=f"tessera-{kind}-", dir="/tmp")
    for path, content in ref.files(tables, kind):
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    return folder


def _scratch():
    return tempfile.mkdtemp(prefix="tessera-out-", dir="/tmp")


def test_folder_lines_equal_blob_lines(spark, tables):
    folder = _land(tables, "voters")
    from_folder = T.read_text_lines(spark, folder).select(
        T.file_name("path").alias("f"), "line")
    from_blobs = T.blob_lines(T.read_landed(spark, f"{tables}/landed_files.parquet", "voters")).select(
        T.file_name("path").alias("f"), "line")
    assert from_folder.exceptAll(from_blobs).count() == 0
    assert from_blobs.exceptAll(from_folder).count() == 0


def test_voter_job_on_folder(spark, tables):
    out = _scratch()
    paths = voters.voter_job(spark, _land(tables, "voters"), out)
    stats, reasons = ref.voters(tables)
    got = {r.party: (r.voters, r.min_age, r.max_age, r.mean_age)
           for r in spark.read.parquet(paths["age_by_party"]).collect()}
    assert got == stats
    counts = {r.reason: r.lines for r in spark.read.parquet(paths["reject_counts"]).collect()}
    assert counts == reasons
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == sum(reasons.values())
    assert set(rejects.columns) == {"path", "line", "reason"}


def test_ledger_and_export_jobs_on_folders(spark, tables):
    out = ledgers.surplus_extremes_job(spark, _land(tables, "receipts"), os.path.join(_scratch(), "x"))
    assert spark.read.parquet(out).count() == len({p for p, _, _ in ref.ledger_rows(tables)})
    out = ledgers.budget_export_job(spark, _land(tables, "budget_export"), os.path.join(_scratch(), "b"))
    got = sorted((r.year, r.receipts, r.outlays, r.surplus) for r in spark.read.parquet(out).collect())
    assert got == sorted(r[1:] for r in ref.budget_rows(tables))


def test_trade_file_job_quarantines_rejects(spark, tables):
    paths = trade_files.trade_file_job(spark, _land(tables, "trades_text"), _scratch())
    accepted = spark.read.parquet(paths["trades"])
    assert sorted(tuple(r) for r in accepted.collect()) == sorted(ref.trade_lines(tables))
    reasons = {r.reason for r in spark.read.parquet(paths["rejects"]).collect()}
    assert "field_count" in reasons


def test_hourly_job_writes_sorted_key_ranges(spark, tables):
    out = os.path.join(_scratch(), "cells")
    hourly.hourly_job(spark, _land(tables, "hourly"), out, ["WX000000020"])
    ranges = sorted(d for d in os.listdir(out) if d.startswith("range_id="))
    assert ranges == ["range_id=0", "range_id=1"]
    low = spark.read.parquet(os.path.join(out, "range_id=0"))
    assert low.where(F.col("row_key") >= "WX000000020").count() == 0
    for f in sorted(os.listdir(os.path.join(out, "range_id=1"))):
        if f.endswith(".parquet"):
            keys = [r.row_key for r in spark.read.parquet(os.path.join(out, "range_id=1", f)).collect()]
            assert keys == sorted(keys)


def test_university_records_from_folder(spark, tables):
    folder = _land(tables, "universities")
    records = universities.read_record_files(spark, folder)
    kept = universities.kept_records(records)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(ref.university_pairs(tables))
    out = universities.correlation_job(spark, folder, os.path.join(_scratch(), "c"), "verbal", "math")
    assert spark.read.parquet(out).collect()[0].records == len(ref.university_pairs(tables))


def test_delimited_lines_with_bare_cr_and_null_marker(spark):
    folder = _scratch()
    # Made-up wind records for the test: bare CR endings, a NULL marker, bad numbers, a missing field, padding.
    with open(os.path.join(folder, "wind.csv"), "w", newline="") as fh:
        fh.write("1971,jan,26.2\r1971,feb,NULL\rx,mar,4.5\r1972,apr,oops\r1973,may\r 1974 , jun, 1.5 \r99999999999,jul,1\r")
    df = T.parse_delimited(T.read_text_lines(spark, folder, T.CR), "year int, month string, knots float")
    rows = [tuple(r) for r in df.select("year", "month", "knots", "rejected", "nulls").collect()]
    assert rows[0][:2] == (1971, "jan") and rows[0][2] == pytest.approx(26.2) and not rows[0][3]
    assert rows[1] == (1971, "feb", None, False, 1)
    assert rows[2][0] is None and rows[3][2] is None and [r[3] for r in rows] == [False, False, True, True, True, False, True]
    assert rows[5][:3] == (1974, " jun", 1.5)


def test_external_temperature_table_reads_in_place(spark, tables):
    folder = _land(tables, "temperature")
    spark.sql("CREATE DATABASE IF NOT EXISTS weather")
    name = weather.declare_external_temperature(spark, folder)
    assert spark.table(name).count() == len(ref.temperatures(tables))


def test_time_keys_round_trip(spark):
    df = spark.createDataFrame([(0,), (1381396363000,), (1709510400277,)], "t bigint")
    rows = df.select("t", time_key("t").alias("k"), time_key("t", True).alias("r")).collect()
    assert [r.k for r in rows] == sorted(r.k for r in rows)
    assert [r.r for r in rows] == sorted((r.r for r in rows), reverse=True)
    assert all(len(r.k) == 19 and len(r.r) == 19 for r in rows)
    back = df.select(time_key("t", True).alias("r")).select(time_from_key("r", True).alias("t"))
    assert sorted(r.t for r in back.collect()) == [0, 1381396363000, 1709510400277]


def test_registered_functions_work_in_sql(spark):
    register_sql_function(spark, "plus_one", "x INT", "INT", "x + 1")
    register_pandas_function(spark, "shout", lambda s: s.str.upper(), "string")
    row = spark.sql("SELECT plus_one(1) AS a, shout('abc') AS b").collect()[0]
    assert (row.a, row.b) == (2, "ABC")
    spark.range(5).createOrReplaceTempView("tessera_nums")
    grouped = spark.sql("SELECT plus_one(CAST(id % 2 AS INT)) AS k, count(*) AS n FROM tessera_nums "
                        "WHERE plus_one(CAST(id AS INT)) > 1 GROUP BY plus_one(CAST(id % 2 AS INT))")
    assert sorted(tuple(r) for r in grouped.collect()) == [(1, 2), (2, 2)]


def test_pipe_rows_groups_keys_for_the_program(spark):
    # A made-up program for the test: it reports runs of equal keys as it reads them.
    program = ("import sys\nprev=None\nn=0\n"
               "for l in sys.stdin:\n k=l.split('\\t')[0]\n"
               " if k!=prev and prev is not None: print(prev+'\\t'+str(n)); n=0\n"
               " prev=k; n+=1\n"
               "if prev is not None: print(prev+'\\t'+str(n))\n")
    df = spark.createDataFrame([(k, i) for i in range(50) for k in "abc"], "k string, v int")
    out = pipe_rows(spark, df.repartition(7), ["{python}", "-c", program], "k string, n int", key=["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 50), ("b", 50), ("c", 50)]


def test_single_file_delimited_export(spark):
    out = os.path.join(_scratch(), "csv")
    df = spark.createDataFrame([("a", 1, None), ("b", 2, 1.5)], "s string, i int, d double")
    sinks.write_delimited(df.repartition(3), out, ",", single_file=True)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    assert sorted(open(os.path.join(out, files[0])).read().splitlines()) == ["a,1,", "b,2,1.5"]


def test_failing_program_fails_the_job(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(Exception):
        pipe_rows(spark, df, ["{python}", "-c", "import sys; sys.exit(3)"], "k string").collect()


def test_rows_that_break_off_fail_the_job(spark):
    # The program would take the first rows for all of them and end well.
    broken = F.when(F.col("id") < 20000, F.col("id")).otherwise(F.raise_error(F.lit("no more rows")).cast("long"))
    df = spark.range(0, 30000, 1, 1).select(broken.alias("n"))
    with pytest.raises(Exception, match="broke off|no more rows"):
        pipe_rows(spark, df, ["cat"], "n long").collect()


def test_any_text_and_nulls_come_back_from_a_program(spark):
    # Made-up texts with everything that lines of fields could confuse.
    rows = [("k", None, 5), ("a\tb", "c\nd\r\ne", None), ("\\N", "\\t\\", 0), ("", '"quoted"', -1), (None, "\u2028é", 2), ("null", "\\\\N", 3)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    assert sorted(map(tuple, pipe_rows(spark, df, ["cat"], "a string, b string, n int").collect()), key=repr) == sorted(rows, key=repr)


def test_key_ranges_follow_unsigned_byte_order(spark):
    # Made-up row keys for the test: capitals, lower case, digits and non-ASCII text.
    keys = ["Zed", "alma", "i", "iz", "hank", "p", "pé", "quinn", "é", "123", "Ö"]
    df = spark.createDataFrame([(k, "items", "x") for k in keys], "row_key string, family string, qualifier string")
    out = os.path.join(_scratch(), "ranges")
    sinks.write_key_ranges(df, out, "row_key", ["i", "p"])
    got = {r.row_key: r.range_id for r in spark.read.parquet(out).collect()}

    def expected(k):
        b = k.encode("utf-8")
        return 0 if b < b"i" else (1 if b < b"p" else 2)

    assert got == {k: expected(k) for k in keys}
    for rid in (0, 1, 2):
        for f in sorted(os.listdir(os.path.join(out, f"range_id={rid}"))):
            if f.endswith(".parquet"):
                ks = [r.row_key for r in spark.read.parquet(os.path.join(out, f"range_id={rid}", f)).collect()]
                assert ks == sorted(ks, key=lambda k: k.encode("utf-8"))


def test_weather_job_on_a_landed_folder(spark, tables):
    folder = _scratch()
    for kind in ("wind", "location", "temperature", "temperature_wide"):
        for path, content in ref.files(tables, kind):
            target = os.path.join(folder, path)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as fh:
                fh.write(content)
    db = weather.weather_job(spark, folder, database="weather_from_folder")
    got = [tuple(r) for r in spark.table(f"{db}.wind").select("station", "year", "month", "knots").collect()]
    want = ref.wind(tables)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert spark.table(f"{db}.location").count() == len(ref.locations(tables))
    assert spark.table(f"{db}.temperature").count() == len(ref.temperatures(tables))


def test_text_after_the_last_record_end_is_no_record(spark, tmp_path):
    # Made-up records: one file ends in the middle of a record, one right after one.
    (tmp_path / "open.txt").write_text("(a (sat verbal 500))(b (sat verbal 600))(c (sat ver")
    (tmp_path / "closed.txt").write_text("(d (sat verbal 700))")
    records = [r["record"] for r in universities.read_record_files(spark, str(tmp_path)).collect()]
    assert sorted(records) == ["(a (sat verbal 500))", "(b (sat verbal 600))", "(d (sat verbal 700))"]


@pytest.mark.parametrize("encoding", ["UTF-16LE", "UTF-16BE"])
def test_large_export_is_read_by_several_tasks(spark, encoding):
    # A made-up export; the letters U+0A0D and U+0D00 hold the bytes of a line end.
    lines = [f"{1000 + i}\t\"1,{i:03}\"\t{i}\t-{i}\t\u0a0d\u0d00\u0a41\U0001f600" for i in range(999)]
    lines[7] = ""
    folder = _scratch()
    with open(os.path.join(folder, "export.txt"), "wb") as fh:
        fh.write("".join(["\ufeff", *[f"{line}\r\n" for line in lines]]).encode(encoding))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5001")
    try:
        read = T.read_text_lines(spark, folder, T.CRLF, encoding=encoding)
        assert read.rdd.getNumPartitions() > 5
        assert sorted(r.line for r in read.collect()) == sorted(lines)
        out = ledgers.budget_export_job(spark, folder, os.path.join(_scratch(), "b"), encoding)
        assert spark.read.parquet(out).count() == 998
    finally:
        spark.conf.set(key, before)
    other = "UTF-16BE" if encoding == "UTF-16LE" else "UTF-16LE"
    with pytest.raises(Exception, match=f"not {other}"):
        T.read_text_lines(spark, folder, T.CRLF, encoding=other).collect()


def test_get_skips_row_groups_without_the_key(spark):
    # Made-up cells; the keys of every file span the whole range.
    cells = spark.range(40_000).selectExpr("concat('row', lpad(id * 7919 % 1000003, 7, '0')) AS row_key", "id AS value") \
        .repartition(8, "row_key")

    def rows_scanned(path, keys):
        found = C.get_rows(spark.read.parquet(path), keys)
        count = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return count, scan.metrics().apply("numOutputRows").value()

    # Without dictionaries, which would do the same for few values.
    options = {"parquet.enable.dictionary": "false"}
    folder = _scratch()
    cells.write.options(**options, **sinks.lookup_options(["row_key"])).parquet(f"{folder}/lookup")
    cells.write.options(**options).parquet(f"{folder}/plain")
    key = cells.where("value = 123").first().row_key
    count, scanned = rows_scanned(f"{folder}/lookup", [key])
    assert count == 1 and scanned < 12_000
    assert rows_scanned(f"{folder}/plain", [key]) == (1, 40_000)
    published = sinks.write_parquet(cells, f"{folder}/published", lookup_by=["row_key"])
    assert rows_scanned(published, ["row0000000x"]) == (0, 0)


def test_line_jobs_count_rejects_while_writing(spark):
    # Made-up lines for the test: whole, short, without an age, too old.
    lines = spark.createDataFrame([("f", line) for line in ("1,a,30,red,5,7", "1,a", "2,b,x,red,5,7", "3,c,200,blue,5,7", "4,d,40,red,1,2")] * 50,
                                  "path string, line string").repartition(6).checkpoint()
    tabs = lines.withColumn("line", F.translate("line", ",", "\t"))
    for n, some in ((1, lines), (0, lines.where("line IS NULL")), (0, spark.createDataFrame([], lines.schema))):
        paths = voters.run_voter_validation(spark, some, os.path.join(_scratch(), "voters"))
        got = {k: sorted(map(tuple, spark.read.parquet(p).collect())) for k, p in paths.items()}
        assert got["reject_counts"] == [("age_not_integer", 50), ("bad_age", 50), ("field_count", 50)] * n
        assert len(got["rejects"]) == 150 * n and got["age_by_party"] == [("red", 100, 30, 40, 35)] * n
        paths = voters.run_tsv_import(spark, tabs.join(some.limit(1).select("path"), "path"), os.path.join(_scratch(), "cells"))
        assert spark.read.parquet(paths["skipped"]).first()[0] == 50 * n
        assert spark.read.parquet(paths["cells"]).count() == 200 * 5 * n
        paths = trade_files.ingest(trade_files.parse_trade_lines(some), os.path.join(_scratch(), "trades"))
        assert spark.read.parquet(paths["trades"]).count() == 0 and spark.read.parquet(paths["rejects"]).count() == 250 * n

"""Pump sensor readings as a stream of appended files.

Sinks are exactly-once across stop and restart:

* file sinks (alerts, enriched alerts) record committed files in the query's
  checkpoint, so a restarted query neither loses nor repeats rows;
* ``foreachBatch`` sinks append each micro-batch under ``batch_id=<n>``,
  stamped with an attempt number; :func:`read_batches` keeps only the newest
  complete attempt of each batch, so a batch replayed after a failure counts
  once and nothing is ever deleted.

Sliding-window results are kept as per-batch partial aggregates (count, sum,
minimum, maximum per window and key) and merged when read.  The merge is exact,
does not depend on batch boundaries or on how late a row arrives, and the
stream itself holds no unbounded state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import cells as C
from tessera.operators.relational import UNSORTED_TASKS, bounded_tasks, broadcast_if_small, stream_lookup_join
from tessera.operators.stats import group_stats
from tessera.sources.text import decode_text

SENSOR_SCHEMA = ("resid string, date string, time string, hz double, disp double, flo double, "
                 "sedppm double, psi double, chlppm double, arrival_ts timestamp")
MEASURES = ("hz", "disp", "flo", "sedppm", "psi", "chlppm")
# Cell qualifiers of the six measures in family 'data'.
CELL_QUALIFIERS = {"hz": "hz", "disp": "disp", "flo": "flo", "sedppm": "sedPPM", "psi": "psi",
                   "chlppm": "chlPPM"}
LOW_PSI = 5.0
# Columns of the sinks, in which an empty stream leaves no file to read them from.
ENRICHED_SCHEMA = ("resid string, date string, psi double, pump_type string, purchase_date string, service_date string, "
                   "vendor string, event_date string, technician string, description string")
WINDOW_PARTIALS_SCHEMA = ("window_start timestamp, window_end timestamp, resid string, date string, readings bigint, "
                          "psi_n bigint, psi_sum double, psi_min double, psi_max double")
BATCH_STATS_SCHEMA = "resid string, date string, " + ", ".join(f"{f}_{m} double" for m in MEASURES for f in ("min", "max", "avg"))
EPISODE_PARTIALS_SCHEMA = "resid string, slot bigint, started timestamp, ended timestamp, alerts bigint, lowest_psi double"
CELLS_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value double"
TEXT_SCHEMA = "resid string, date string, time string, " + ", ".join(f"{m} double" for m in MEASURES)
WINDOW = "6 seconds"
SLIDE = "2 seconds"
BATCH_INTERVAL = "2 seconds"
# Windows are formed by stretches of this length, in tasks of about so many readings.
STRETCH_SECONDS = 600
STRETCH_TASK_ROWS = 150_000
# An alert this long after the pump's last one starts a new episode.
EPISODE_GAP_SECONDS = 6 * 3600


def read_stream(spark: SparkSession, folder: str, fmt: str = "parquet", glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings appended as files to ``folder``, under the declared schema."""
    reader = spark.readStream.schema(SENSOR_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def alerts(readings: DataFrame, threshold: float = LOW_PSI) -> DataFrame:
    """Readings with psi strictly below ``threshold``; a null psi never alerts."""
    return readings.where(F.col("psi") < threshold)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=BATCH_INTERVAL)


def start_file_sink(df: DataFrame, output: str, checkpoint: str, once: bool = True,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files in ``output`` with a checkpoint."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start(output)


def alert_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
              glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: append every low-pressure reading under ``watched`` to ``output``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_file_sink(alerts(stream), output, checkpoint, once)


def enrich_alerts(alert_stream: DataFrame, pumps: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Alerts joined to pump details and every maintenance event of the pump.

    Both lookups are static and loaded once; they are broadcast when they are
    checked to be small, otherwise each pump's alerts are spread over several tasks.
    """
    p = pumps.select("resid", "pump_type", "purchase_date", "service_date", "vendor")
    m = maintenance.select("resid", "event_date", "technician", "description")
    return stream_lookup_join(stream_lookup_join(alert_stream.select("resid", "date", "psi"), p, "resid"), m, "resid")


def enrichment_job(spark: SparkSession, watched: str, pumps: DataFrame, maintenance: DataFrame,
                   output: str, checkpoint: str, once: bool = True, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: enriched alerts appended to ``output``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_file_sink(enrich_alerts(alerts(stream), pumps, maintenance), output, checkpoint, once)


def _batch_writer(output: str, build):
    """A ``foreachBatch`` function appending ``build(batch)`` under
    ``batch_id=<n>``, stamped with this attempt's number (nanoseconds)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        import time

        (build(batch).withColumn("attempt", F.lit(time.time_ns()).cast("bigint"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(output))

    return write


def read_batches(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """The rows of a batch sink: per batch, only its newest written attempt.

    Attempts are found with one small aggregation and joined back (the list
    holds one row per batch).  With ``schema``, the sink's columns, a sink that
    never got a row gives an empty result.
    """
    reader = spark.read.schema(f"{schema}, attempt bigint, batch_id bigint") if schema else spark.read
    rows = reader.parquet(output)
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(broadcast_if_small(newest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def start_batch_sink(df: DataFrame, output: str, checkpoint: str, build, once: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(output, build))
    return _trigger(writer, once).start()


def text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path`` and ``line`` of text files landing in a folder, as a stream."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def file_lines(files: DataFrame) -> DataFrame:
    """``path`` and ``line`` of a stream of whole files (``path``, ``content``)."""
    lines = F.split(F.regexp_replace(decode_text(F.col("content")), r"\n\z", ""), "\n", -1)
    return files.select("path", F.explode(lines).alias("line"))


def parse_readings(lines: DataFrame) -> DataFrame:
    """``lines`` with the fields of a reading and whether the line was ``accepted``.

    A reading has at least nine comma-separated fields, the fourth to ninth being
    decimal numbers that white space may surround; more fields are ignored.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    number = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
    texts = [F.coalesce(F.get(fields, F.lit(i)), F.lit("")) for i in range(9)]
    numbers = [F.regexp_extract(text, number, 1).try_cast("double") for text in texts[3:]]
    accepted = F.size(fields) >= 9
    for value in numbers:
        accepted = accepted & value.isNotNull()
    return lines.select("path", "line", *(t.alias(n) for t, n in zip(texts, ("resid", "date", "time"))),
                        *(v.alias(m) for v, m in zip(numbers, MEASURES)), accepted.alias("accepted"))


def start_text_sink(lines: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Sort a stream of lines into ``readings``, ``alerts`` (low pressure) and ``rejects`` (path and line) below ``output``."""
    columns = ["resid", "date", "time", *MEASURES]
    readings = _batch_writer(f"{output}/readings", lambda batch: batch.where("accepted").select(columns))
    low = _batch_writer(f"{output}/alerts", lambda batch: alerts(batch.where("accepted")).select(columns))
    rejects = _batch_writer(f"{output}/rejects", lambda batch: batch.where("NOT accepted").select("path", "line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_readings(batch).persist()
        for part in (readings, low, rejects):
            part(parsed, batch_id)
        parsed.unpersist()

    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), once).start()


def text_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: comma-separated reading files landing in ``watched``."""
    return start_text_sink(text_lines(spark, watched, max_files_per_trigger), output, checkpoint, once)


def window_partials(batch: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Partial aggregates of one micro-batch per sliding window, pump and date.

    The window size must be a whole number of slides.  Readings are dealt over tasks by
    pump, date and stretch of time, so a task's memory doesn't grow with the batch.  A
    stretch holds the windows that start in it; readings near its end also go to the next.
    """
    length, step = (F.expr(f"INTERVAL '{text}'") for text in (size, slide))
    # The first and last window that hold a reading.
    last = F.window("arrival_ts", slide)["start"]
    first = F.col("last") - length + step

    def stretch(start: Column) -> Column:
        return F.floor(F.unix_seconds(start) / STRETCH_SECONDS)

    placed = batch.select("resid", "date", "psi", last.alias("last")).withColumn(
        "stretch", F.explode(F.sequence(stretch(first), stretch(F.col("last")))))
    dealt = bounded_tasks(placed, ["stretch", "resid", "date"], STRETCH_TASK_ROWS)
    windows = dealt.withColumn("window_start", F.explode(F.sequence(first, F.col("last"), step))) \
        .where(F.col("stretch") == stretch(F.col("window_start")))
    return windows.groupBy("stretch", "window_start", "resid", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.count("psi").alias("psi_n"),
        F.sum("psi").alias("psi_sum"), F.min("psi").alias("psi_min"), F.max("psi").alias("psi_max"),
    ).select("window_start", (F.col("window_start") + length).alias("window_end"),
             "resid", "date", "readings", "psi_n", "psi_sum", "psi_min", "psi_max")


def window_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
               glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: keep sliding-window partial aggregates below ``output``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_batch_sink(stream, output, checkpoint, window_partials, once)


def merged_windows(partials: DataFrame) -> DataFrame:
    """The complete window state: partial aggregates merged per window and key."""
    keys = ["window_start", "window_end", "resid", "date"]
    return bounded_tasks(partials, keys).groupBy(*keys).agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.max("psi_max").alias("max_psi"), F.min("psi_min").alias("min_psi"),
        (F.sum("psi_sum") / F.sum("psi_n")).alias("avg_psi"),
    )


_PARTIAL_COLUMNS = ["window_start", "window_end", "resid", "date", "readings", "psi_n", "psi_sum",
                    "psi_min", "psi_max"]


def compact_window_partials(spark: SparkSession, partials_path: str, output: str,
                            through_batch: int | None = None) -> str:
    """Merge the partials of batches up to ``through_batch`` (all by default)
    into one partial per window and key, written to ``output``.

    The stream keeps appending batch folders; readers combine the compacted
    snapshot with the batches after it (:func:`partials_since_compaction`), so
    reads stay proportional to windows rather than to batches.  Nothing is
    deleted.
    """
    partials = read_batches(spark, partials_path)
    if through_batch is None:
        through_batch = partials.agg(F.max("batch_id")).collect()[0][0]
    done = partials.where(F.col("batch_id") <= through_batch)
    merged = done.groupBy("window_start", "window_end", "resid", "date").agg(
        F.sum("readings").alias("readings"), F.sum("psi_n").alias("psi_n"),
        F.sum("psi_sum").alias("psi_sum"), F.min("psi_min").alias("psi_min"),
        F.max("psi_max").alias("psi_max"))
    merged.withColumn("through_batch", F.lit(through_batch).cast("bigint")).write.parquet(output)
    return output


def partials_since_compaction(spark: SparkSession, compacted_path: str, partials_path: str) -> DataFrame:
    """The compacted snapshot plus the partials of later batches."""
    compacted = spark.read.parquet(compacted_path)
    through = compacted.agg(F.max("through_batch")).collect()[0][0]
    newer = read_batches(spark, partials_path)
    if through is not None:
        newer = newer.where(F.col("batch_id") > through)
    return compacted.select(*_PARTIAL_COLUMNS).unionByName(newer.select(*_PARTIAL_COLUMNS))


def window_counts(partials: DataFrame) -> DataFrame:
    """Readings per pump and date in each 6-second window sliding by 2 seconds."""
    return merged_windows(partials).select("window_start", "window_end", "resid", "date", "readings")


def window_psi_stats(partials: DataFrame) -> DataFrame:
    """Maximum, minimum and mean psi per pump and date in each window."""
    return merged_windows(partials).select("window_start", "window_end", "resid", "date",
                                           "max_psi", "min_psi", "avg_psi")


def window_state_job(spark: SparkSession, watched: str, output: str, checkpoint: str,
                     watermark: str = "1 hour", once: bool = True, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry, stateful form: a watermarked sliding-window aggregation.

    Spark keeps each open window's aggregate in the state store (checkpointed,
    restartable) and drops it once the watermark passes the window's end, so
    state stays bounded; readings arriving later than ``watermark`` behind the
    newest one are not counted.  Each micro-batch's updated windows are written
    under ``output/batch_id=<n>``; :func:`current_windows` reads the latest
    update of every window from :func:`read_batches`.
    """
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    agg = stream.withWatermark("arrival_ts", watermark).groupBy(
        F.window("arrival_ts", WINDOW, SLIDE).alias("w"), "resid", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.max("psi").alias("max_psi"),
        F.min("psi").alias("min_psi"), F.avg("psi").alias("avg_psi"))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "resid", "date", "readings", "max_psi", "min_psi", "avg_psi")
    writer = flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_batch_writer(output, lambda batch: batch))
    return _trigger(writer, once).start()


def current_windows(updates: DataFrame) -> DataFrame:
    """The latest written update of every window and key."""
    keys = ["window_start", "window_end", "resid", "date"]
    latest = F.max_by(F.struct("readings", "max_psi", "min_psi", "avg_psi"), "batch_id").alias("_s")
    return updates.groupBy(*keys).agg(latest).select(*keys, "_s.*")


def reading_second() -> Column:
    """The UTC second of a reading's ``date`` (month/day/year, 20yy if the year has two digits) and
    ``time`` (hour:minute), whatever the session's zone; null if either is missing or no such time."""
    day = F.try_to_date(F.regexp_replace("date", r"/([0-9]{2})\z", "/20$1"), "M/d/yyyy")
    clock = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"
    hour, minute = (F.regexp_extract("time", clock, i).try_cast("int") for i in (1, 2))
    return F.unix_date(day).cast("bigint") * 86_400 + hour * 3600 + minute * 60


def episode_partials(batch: DataFrame) -> DataFrame:
    """Alerts of one micro-batch per pump and slot of time.

    A slot is as long as the gap that ends an episode, so its alerts always belong together.
    """
    timed = alerts(batch).withColumn("second", reading_second()).where(F.col("second").isNotNull())
    at = F.timestamp_seconds("second")
    return timed.groupBy("resid", F.floor(F.col("second") / EPISODE_GAP_SECONDS).alias("slot")).agg(
        F.min(at).alias("started"), F.max(at).alias("ended"), F.count(F.lit(1)).alias("alerts"),
        F.min("psi").alias("lowest_psi"))


def episode_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: keep what :func:`pressure_episodes` needs below ``output``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_batch_sink(stream, output, checkpoint, episode_partials, once)


def pressure_episodes(partials: DataFrame) -> DataFrame:
    """Low-pressure episodes per pump, from the alerts that have arrived so far.

    It can be read at any time; a late alert corrects its episode in the next reading, and
    may join two into one.  The merge doesn't depend on batches or order.  A pump has at most
    one row per slot when its slots are put in order, however many alerts it gives.
    """
    def merged(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy("resid", key).agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                              F.sum("alerts").alias("alerts"), F.min("lowest_psi").alias("lowest_psi"))

    order = Window.partitionBy("resid").orderBy("slot")
    pause = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(order))
    slots = merged(partials, "slot").withColumn("first", F.coalesce(pause >= EPISODE_GAP_SECONDS, F.lit(True)).cast("int"))
    return merged(slots.withColumn("episode", F.sum("first").over(order)), "episode").drop("episode")


def batch_stats(batch: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of the six measures per pump and date."""
    return group_stats(batch, ["resid", "date"], MEASURES, ("min", "max", "avg"))


def batch_stats_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
                    glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: per micro-batch statistics under ``output/batch_id=<n>``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_batch_sink(stream, output, checkpoint, batch_stats, once)


def readings_to_cells(readings: DataFrame) -> DataFrame:
    """Measures under family ``data`` and low psi under ``alert``, keyed
    ``resid_date time``, versioned by arrival time in epoch milliseconds."""
    key = F.concat(F.col("resid"), F.lit("_"), F.col("date"), F.lit(" "), F.col("time"))
    mapping = {f"data:{CELL_QUALIFIERS[m]}": F.col(m) for m in MEASURES}
    mapping["alert:psi"] = F.when(F.col("psi") < LOW_PSI, F.col("psi"))
    return C.to_cells(readings, key, mapping, F.unix_millis("arrival_ts"), value_type="double")


def cells_job(spark: SparkSession, watched: str, output: str, checkpoint: str, once: bool = True,
              glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Job entry: write each micro-batch's cells to the cell table ``output``."""
    stream = read_stream(spark, watched, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return start_batch_sink(stream, output, checkpoint, readings_to_cells, once)


def latest_sensor_cells(cells: DataFrame) -> DataFrame:
    """The cell table's latest state: greatest ts, then greatest value.

    Few cells are ever replaced, so they are dealt out by row as they are: combining
    them first would sort each task's whole input, and spill it.
    """
    columns = cells.select("row_key", "family", "qualifier", "ts", "value")
    return C.latest_cells(bounded_tasks(columns, ["row_key"], most=UNSORTED_TASKS))

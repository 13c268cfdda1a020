"""Sensor stream jobs run over the stored readings table.

Each job streams the ``sensor_readings`` table as the watched input, runs to
the end of the available files, and returns the final output read back from
its sink.  Outputs and checkpoints live below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_path
from tessera.sources.tables import read_table
from tessera.streaming import sensors as S


def _watched(tables_dir: str, table: str = "sensor_readings") -> str:
    """The table as a stream's input.  As a pattern, which only this name fits, the
    path stands for a single file as well as for a folder of files."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def sensor_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every low-pressure reading, appended by a checkpointed stream."""
    out, ckpt = _folders(spark, "sensor-alerts")
    _run(S.alert_job(spark, _watched(tables_dir), out, ckpt))
    return spark.read.schema(S.SENSOR_SCHEMA).parquet(out)


def sensor_alert_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed alerts joined to pump details and maintenance events."""
    out, ckpt = _folders(spark, "sensor-enriched")
    _run(S.enrichment_job(spark, _watched(tables_dir), read_table(spark, tables_dir, "pumps"),
                          read_table(spark, tables_dir, "pump_maintenance"), out, ckpt))
    return spark.read.schema(S.ENRICHED_SCHEMA).parquet(out).select(
        "resid", "date", "psi", "pump_type", "purchase_date", "service_date", "vendor",
        "event_date", "technician", "description")


def _window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window partials that a stream over the stored readings keeps."""
    out, ckpt = _folders(spark, "sensor-windows")
    _run(S.window_job(spark, _watched(tables_dir), out, ckpt))
    return S.read_batches(spark, out, S.WINDOW_PARTIALS_SCHEMA)


def sensor_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per pump and date in 6-second windows sliding by 2 seconds."""
    return S.window_counts(_window_partials(spark, tables_dir))


def sensor_window_psi_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum, minimum and mean psi per pump and date in the same windows."""
    return S.window_psi_stats(_window_partials(spark, tables_dir))


def pressure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-pressure alerts of each pump, grouped into episodes that six hours without an alert end."""
    out, ckpt = _folders(spark, "sensor-episodes")
    _run(S.episode_job(spark, _watched(tables_dir), out, ckpt))
    return S.pressure_episodes(S.read_batches(spark, out, S.EPISODE_PARTIALS_SCHEMA))


def sensor_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch statistics of the six measures per pump and date."""
    out, ckpt = _folders(spark, "sensor-batch-stats")
    _run(S.batch_stats_job(spark, _watched(tables_dir), out, ckpt))
    return S.read_batches(spark, out, S.BATCH_STATS_SCHEMA)


def sensor_stream_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings streamed into a versioned cell table; its latest state."""
    out, ckpt = _folders(spark, "sensor-cells")
    _run(S.cells_job(spark, _watched(tables_dir), out, ckpt))
    return S.latest_sensor_cells(S.read_batches(spark, out, S.CELLS_SCHEMA))


def sensor_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from landed comma-separated files; alerts and rejected lines go to outputs of their own."""
    out, ckpt = _folders(spark, "sensor-text")
    files = spark.readStream.schema("path string, content binary").parquet(_watched(tables_dir, "sensor_files"))
    _run(S.start_text_sink(S.file_lines(files), out, ckpt))
    return S.read_batches(spark, f"{out}/readings", S.TEXT_SCHEMA).drop("batch_id")


SENSOR_ALERT_STREAM_SQL = "SELECT * FROM sensor_readings WHERE psi < 5.0"

SENSOR_ALERT_ENRICHMENT_SQL = """
SELECT r.resid, r.date, r.psi, p.pump_type, p.purchase_date, p.service_date, p.vendor,
       m.event_date, m.technician, m.description
FROM sensor_readings r JOIN pumps p ON r.resid = p.resid JOIN pump_maintenance m ON r.resid = m.resid
WHERE r.psi < 5.0"""

_WINDOWS_CTE = """w AS (
  SELECT s.*, to_timestamp(floor(epoch_us(arrival_ts) / 2000000) * 2 - k * 2) AS window_start
  FROM sensor_readings s, (VALUES (0), (1), (2)) t(k))"""

SENSOR_WINDOW_COUNTS_SQL = f"""WITH {_WINDOWS_CTE}
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, resid, date, count(*) AS readings
FROM w GROUP BY ALL"""

SENSOR_WINDOW_PSI_STATS_SQL = f"""WITH {_WINDOWS_CTE}
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, resid, date,
       max(psi) AS max_psi, min(psi) AS min_psi, avg(psi) AS avg_psi
FROM w GROUP BY window_start, resid, date"""

SENSOR_STREAM_TO_CELLS_SQL = """
WITH c AS (
  SELECT resid || '_' || date || ' ' || time AS row_key, f.family, f.qualifier,
         epoch_ms(arrival_ts) AS ts, f.value
  FROM sensor_readings, LATERAL (VALUES ('data', 'hz', hz), ('data', 'disp', disp), ('data', 'flo', flo),
       ('data', 'sedPPM', sedppm), ('data', 'psi', psi), ('data', 'chlPPM', chlppm),
       ('alert', 'psi', CASE WHEN psi < 5.0 THEN psi END)) f(family, qualifier, value)
  WHERE f.value IS NOT NULL)
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
FROM c GROUP BY row_key, family, qualifier"""

PRESSURE_EPISODES_SQL = """
WITH a AS (
  SELECT resid, psi, make_timestamp(2000 + CAST(split_part(date, '/', 3) AS BIGINT) % 100, CAST(split_part(date, '/', 1) AS BIGINT),
         CAST(split_part(date, '/', 2) AS BIGINT), CAST(split_part(time, ':', 1) AS BIGINT),
         CAST(split_part(time, ':', 2) AS BIGINT), 0) AS read_at
  FROM sensor_readings WHERE psi < 5.0),
b AS (SELECT *, coalesce(read_at - lag(read_at) OVER w >= INTERVAL 6 HOUR, true) AS first FROM a WINDOW w AS (PARTITION BY resid ORDER BY read_at)),
c AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY resid ORDER BY read_at) AS episode FROM b)
SELECT resid, min(read_at) AS started, max(read_at) AS ended, count(*) AS alerts, min(psi) AS lowest_psi
FROM c GROUP BY resid, episode"""

"""Versioned wide-column cells as an ordinary change-log DataFrame.

A cell row is ``(tbl?, row_key, family, qualifier, ts, seq?, value)``; the
optional ``tbl`` names a store table and the optional ``seq`` is a write
sequence.  A *column* is ``(tbl, row_key, family, qualifier)``.  Cells of one
column with equal ``ts`` are one version, and the greatest ``seq`` (or, without
``seq``, the greatest value) replaced the others.  Versions order by ``ts``
descending.  A missing cell is a missing row, never a null value.

Store calls that act on one row at a time (get, put, delete, increment,
check-and-put, scans with filters) are set operations here: every operator
handles any number of rows and keys in one distributed plan.  Reductions use
aggregates that combine partially before the shuffle, so a column with millions
of versions costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import int_text
from tessera.operators.relational import BROADCAST_MAX_ROWS, broadcast_if_small, lookup_join
from tessera.session import ship_package
from tessera.sources.sinks import lookup_options

CELL_FIELDS = ("row_key", "family", "qualifier")
#: Writes of one store row or column are handled in ranges of so many sequence numbers.
SEQ_RANGE = 1 << 17


def column_keys(cells: DataFrame) -> list[str]:
    """Columns that identify a cell column: ``tbl`` (when present), row key,
    family and qualifier."""
    return (["tbl"] if "tbl" in cells.columns else []) + list(CELL_FIELDS)


def row_keys(cells: DataFrame) -> list[str]:
    """Columns that identify a row."""
    return (["tbl"] if "tbl" in cells.columns else []) + ["row_key"]


def _payload(cells: DataFrame) -> list[str]:
    keys = set(column_keys(cells))
    return [c for c in cells.columns if c not in keys]


def _version_order(cells: DataFrame) -> list[str]:
    """Fields deciding which cell wins: ts, then seq when present."""
    return ["ts", "seq"] if "seq" in cells.columns else ["ts"]


def to_cells(df: DataFrame, row_key: Column, mapping: Mapping[str, Column | str],
             ts: Column | int, seq: Column | None = None, tbl: str | None = None,
             value_type: str = "string") -> DataFrame:
    """Typed rows to one cell per mapped field.

    ``mapping`` maps ``"family:qualifier"`` to a column; values become text
    (plain digits for integers) unless ``value_type`` names another common
    type, and a null field writes no cell.
    """
    ts_col = ts if isinstance(ts, Column) else F.lit(ts).cast("bigint")
    entries = []
    for name, col in mapping.items():
        family, qualifier = name.split(":", 1)
        c = F.col(col) if isinstance(col, str) else col
        entries.append(F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                                c.cast(value_type).alias("value")))
    base = [row_key.alias("row_key"), ts_col.cast("bigint").alias("ts")]
    if seq is not None:
        base.append(seq.cast("bigint").alias("seq"))
    out = df.select(*base, F.explode(F.array(*entries)).alias("_c")) \
        .where(F.col("_c.value").isNotNull())
    cols = ["row_key", F.col("_c.family").alias("family"), F.col("_c.qualifier").alias("qualifier"),
            "ts", *(["seq"] if seq is not None else []), F.col("_c.value").alias("value")]
    out = out.select(*cols)
    if tbl is not None:
        out = out.select(F.lit(tbl).alias("tbl"), *out.columns)
    return out


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every column: the default scan.

    One aggregation with ``max(struct(ts, seq, ...))``; structs compare field by
    field, so the greatest ts wins and the greatest seq breaks ties.
    """
    keys = column_keys(cells)
    order = _version_order(cells)
    rest = [c for c in _payload(cells) if c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return cells.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}") for c in _payload(cells)])


def collapse_versions(cells: DataFrame) -> DataFrame:
    """One row per column and ts: the cell with the greatest seq (or value)."""
    keys = column_keys(cells) + ["ts"]
    rest = [c for c in _payload(cells) if c != "ts"]
    winner = F.max(F.struct(*rest)).alias("_w")
    return cells.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}") for c in rest]) \
        .select(*cells.columns)


def _numbered_versions(cells: DataFrame, max_versions: int | None) -> DataFrame:
    """Collapsed versions with ``version`` 1 for the newest.  A constant bound
    lets Spark cut each column to that many rows before the window shuffle."""
    keys = column_keys(cells)
    w = Window.partitionBy(*keys).orderBy(F.desc("ts"))
    numbered = collapse_versions(cells).withColumn("version", F.row_number().over(w))
    if max_versions is not None:
        numbered = numbered.where(F.col("version") <= max_versions)
    return numbered


def cell_versions(cells: DataFrame, n: int | None = None) -> DataFrame:
    """The newest ``n`` versions of every column (all with ``n=None``),
    numbered from 1 = newest."""
    return _numbered_versions(cells, n).withColumn("version", F.col("version").cast("int"))


def retain_versions(cells: DataFrame, limits: Mapping[str, int | None],
                    default: int | None = 1) -> DataFrame:
    """Trim history to a per-family version limit (``None`` keeps every version).

    Idempotent: trimming a trimmed table changes nothing.
    """
    bounded = [v for v in [*limits.values(), default] if v is not None]
    unbounded = any(v is None for v in [*limits.values(), default])
    numbered = _numbered_versions(cells, None if unbounded else max(bounded))
    limit = F.lit(default) if default is not None else F.lit(None).cast("int")
    for family, n in limits.items():
        limit = F.when(F.col("family") == family, F.lit(n) if n is not None else F.lit(None)).otherwise(limit)
    return numbered.where(limit.isNull() | (F.col("version") <= limit)).drop("version")


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Add versions; a put on an existing column and ts replaces that version
    when its seq is greater."""
    return collapse_versions(cells.unionByName(puts.select(*cells.columns)))


def delete_cells(cells: DataFrame, deletes: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Remove cells matched by deletes, up to each delete's ts.

    A delete ``(tbl, row_key, family, qualifier, ts)`` removes that column when
    both names are set, a whole family when the qualifier is null, and the whole
    row when the family is null; cells newer than the delete stay.  Only the
    latest delete of each row, family and column matters, so a cell meets one
    row of each of the three kinds, however many deletes there are.
    """
    rk = row_keys(cells)
    family, qualifier = F.col("family").isNotNull(), F.col("qualifier").isNotNull()
    kept = cells
    for keys, kind in ((rk, ~family), ([*rk, "family"], family & ~qualifier), ([*rk, "family", "qualifier"], family & qualifier)):
        latest = deletes.where(kind).groupBy(*keys).agg(F.max("ts").alias("_cut"))
        kept = lookup_join(kept, latest, keys, "left", max_rows=broadcast_rows) \
            .where(F.col("_cut").isNull() | (F.col("ts") > F.col("_cut"))).select(*cells.columns)
    return kept


def increment_cells(cells: DataFrame, increments: DataFrame) -> DataFrame:
    """Apply integer deltas to counters: one row per incremented column with the
    number of increments and the new value (missing counter = 0).

    A non-integer current value or delta gives a null new value.  Deltas are
    summed per column before anything else; only the cells of incremented
    columns are reduced to their latest value.
    """
    keys = column_keys(cells)
    delta = int_text("value")
    per_col = increments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("increments"),
        F.sum(delta).alias("_delta"),
        F.max(F.when(delta.isNull(), 1).otherwise(0)).alias("_bad"),
        F.max("ts").alias("ts"),
        F.max("seq").alias("seq"),
    )
    touched = cells.join(broadcast_if_small(per_col.select(*keys)), keys, "left_semi")
    current = latest_cells(touched).select(*keys, F.col("value").alias("_cur"))
    joined = per_col.join(current, keys, "left")
    cur = F.when(F.col("_cur").isNull(), F.lit(0).cast("bigint")).otherwise(int_text("_cur"))
    new_value = F.when(F.col("_bad") == 0, cur + F.col("_delta"))
    return joined.select(*keys, "increments", new_value.alias("new_value"), "ts", "seq")


def _columns_of(batches, names: list[str]):
    """Rows of Arrow batches as tuples, in order."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _in_batches(rows, schema, size: int = 10_000):
    """Tuples as Arrow batches of a bounded size."""
    import itertools

    import pyarrow as pa

    rows = iter(rows)
    while chunk := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)


def conditional_update(cells: DataFrame, requests: DataFrame, range_width: int = SEQ_RANGE) -> DataFrame:
    """Apply check-and-put requests per column in seq order.

    A request applies when its expected text equals the column's current value
    (both null counts as equal); the current value starts as the latest stored
    value.  Returns every request with ``applied`` and ``value_after``.

    The requests of a column depend on each other, so a busy column is cut into
    ranges of seq that run in parallel.  After a request applies, the next to do so is
    the first later one that expects its value; read backwards, a range thus tells for
    every value that it may begin with which value it ends with.  These short tables
    give the value at the start of each range, from which the range is then replayed.
    """
    import pyarrow as pa

    keys = column_keys(cells)
    ship_package(cells.sparkSession)
    touched = cells.join(broadcast_if_small(requests.select(*keys).distinct()), keys, "left_semi")
    part = F.floor(F.col("seq") / F.lit(range_width)).alias("part")
    asked = requests.select(*keys, part, "seq", "ts", "value", "expected")
    names = [(k, pa.string()) for k in keys] + [("part", pa.int64())]
    ddl = "".join(f"{k} string, " for k in keys)
    outcome = pa.schema([*names, ("before", pa.string()), ("after", pa.string())])
    entry = pa.schema([*names, ("value", pa.string())])
    replayed = pa.schema([*names[:-1], *[(c, pa.int64()) for c in ("ts", "seq")], ("value", pa.string()), ("applied", pa.bool_()),
                          ("value_after", pa.string())])
    width = len(names)

    def outcomes(batches):
        """Per range the value that it ends with for each value that some request expects, latest request first."""
        def rows():
            place, ends = None, {}
            for row in _columns_of(batches, [*keys, "part", "expected", "value"]):
                if row[:width] != place:
                    yield from ((*place, before, after) for before, after in ends.items())
                    place, ends = row[:width], {}
                ends[row[width]] = ends.get(row[width + 1], row[width + 1])
            yield from ((*place, before, after) for before, after in ends.items())

        return _in_batches(rows(), outcome)

    def entries(batches):
        """The value that each range begins with; a column's stored value comes first, as part null."""
        def rows():
            column, part, value, ahead = None, None, None, None
            for row in _columns_of(batches, [*keys, "part", "before", "after"]):
                if row[:width - 1] != column:
                    column, part, ahead = row[:width - 1], None, row[-1]
                    continue
                if row[width - 1] != part:
                    part, value = row[width - 1], ahead
                    yield (*column, part, value)
                if row[-2] == value:
                    ahead = row[-1]

        return _in_batches(rows(), entry)

    def replay(batches):
        """Requests of a range in order, after a row (seq null) with the value that the range begins with."""
        def rows():
            value = None
            for *column, seq, ts, new, expected in _columns_of(batches, [*keys, "seq", "ts", "value", "expected"]):
                if seq is None:
                    value = new
                    continue
                applies = expected == value
                value = new if applies else value
                yield (*column, ts, seq, new, applies, value)

        return _in_batches(rows(), replayed)

    ends = (asked.repartition(*keys, "part").sortWithinPartitions(*keys, "part", F.desc("seq"))
            .mapInArrow(outcomes, f"{ddl}part long, before string, after string"))
    none = F.lit(None)
    stored = asked.select(*keys).distinct().join(latest_cells(touched).select(*keys, "value"), keys, "left").select(
        *keys, none.cast("long").alias("part"), none.cast("string").alias("before"), F.col("value").alias("after"))
    starts = (stored.unionByName(ends).repartition(*keys).sortWithinPartitions(*keys, F.asc_nulls_first("part"))
              .mapInArrow(entries, f"{ddl}part long, value string"))
    openings = starts.select(*keys, "part", none.cast("long").alias("seq"), none.cast("long").alias("ts"), "value",
                             none.cast("string").alias("expected"))
    return (openings.unionByName(asked).repartition(*keys, "part").sortWithinPartitions(*keys, "part", F.asc_nulls_first("seq"))
            .mapInArrow(replay, f"{ddl}ts long, seq long, value string, applied boolean, value_after string"))


def get_rows(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells whose row key equals one of ``keys`` exactly; the key list becomes
    an ``IN`` predicate that Parquet row-group statistics and Bloom filters can use
    (see :func:`tessera.sources.sinks.lookup_options`)."""
    return cells.where(F.col("row_key").isin(list(keys)))


def select_columns(cells: DataFrame, families: Sequence[str] = (),
                   columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Restrict to whole families and to single ``(family, qualifier)`` columns."""
    cond = F.lit(False)
    if families:
        cond = cond | F.col("family").isin(list(families))
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(cond)


def scan_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Rows with ``start <= row_key < stop`` in unsigned byte order (Spark's
    string order), pushed into the Parquet scan as a range predicate."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def limit_row_keys(cells: DataFrame, n: int) -> DataFrame:
    """All cells of the first ``n`` row keys in key order; the limit counts rows,
    not cells.  The ``n`` keys are a bounded top-k, safe to broadcast."""
    rk = row_keys(cells)
    first = cells.select(*rk).distinct().orderBy(*rk).limit(n)
    return cells.join(F.broadcast(first), rk, "left_semi")


def count_row_keys(cells: DataFrame) -> DataFrame:
    """Rows holding at least one cell, per store table."""
    group = ["tbl"] if "tbl" in cells.columns else []
    return cells.select(*group, "row_key").distinct().groupBy(*group) \
        .agg(F.count(F.lit(1)).alias("row_count"))


def nest_rows(cells: DataFrame) -> DataFrame:
    """One row per row key: family -> qualifier -> ts -> value maps.

    The cells are shuffled once by row; the three grouping levels below all
    reuse that partitioning.
    """
    rk = row_keys(cells)
    versions = collapse_versions(cells).repartition(*rk)
    by_col = versions.groupBy(*rk, "family", "qualifier").agg(
        F.map_from_entries(F.collect_list(F.struct("ts", "value"))).alias("_v"))
    by_fam = by_col.groupBy(*rk, "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "_v"))).alias("_q"))
    return by_fam.groupBy(*rk).agg(
        F.map_from_entries(F.collect_list(F.struct("family", "_q"))).alias("cells"))


def filter_rows_by_column(cells: DataFrame, family: str, qualifier: str,
                          predicate: Callable[[Column], Column],
                          keep_missing: bool = True, few_versions: bool = False) -> DataFrame:
    """Row filter on the latest value of one column.

    A row is kept when the latest value of ``family:qualifier`` passes
    ``predicate`` (a null result fails); rows without that column pass unless
    ``keep_missing`` is false.  Returns the kept rows' latest cells.

    By default versions are combined before the cells are shuffled by row, which
    takes a shuffle by column.  Where columns have ``few_versions`` there is little
    to combine, and one shuffle by row serves both steps.
    """
    latest = latest_cells(cells.repartition(*row_keys(cells)) if few_versions else cells)
    rk = row_keys(latest)
    target = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    passes = F.coalesce(predicate(F.col("value")), F.lit(False))
    w = Window.partitionBy(*rk)
    flagged = latest.withColumn("_fail", F.max(F.when(target & ~passes, 1).otherwise(0)).over(w)) \
        .withColumn("_has", F.max(F.when(target, 1).otherwise(0)).over(w))
    keep = F.col("_fail") == 0
    if not keep_missing:
        keep = keep & (F.col("_has") == 1)
    return flagged.where(keep).drop("_fail", "_has")


def cells_to_table(cells: DataFrame, mapping: Mapping[str, tuple[str, str]],
                   key_name: str = "row_key") -> DataFrame:
    """A table with one row per row key and one text column per mapped cell
    column, holding its latest value (null when missing).

    One aggregation grouped by row: ``max_by(value, (ts, seq))`` restricted to
    each mapped column, so no separate latest-cell pass is needed.  Callers
    convert the text columns to their types.
    """
    rk = row_keys(cells)
    order = _version_order(cells)
    aggs = []
    for name, (family, qualifier) in mapping.items():
        target = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max_by(F.col("value"), F.when(target, F.struct(*order))).alias(name))
    out = cells.groupBy(*rk).agg(*aggs)
    return out.withColumnRenamed("row_key", key_name) if key_name != "row_key" else out


def _as_integer(text: str | None) -> int | None:
    """The integer that a text is, with an optional sign, or None."""
    digits = (text or "")[1:] if (text or "")[:1] in ("+", "-") else text or ""
    return int(text) if digits.isascii() and digits.isdigit() else None


def _replay_columns(batches):
    """Writes that increments and check-and-puts come to, from events sorted by column and seq.

    All that counts of a column is its newest version: a delete up to a time either
    leaves it or empties the column.  So a column of any length is read as a stream.
    """
    import pyarrow as pa

    names = ["tbl", "row_key", "family", "qualifier", "ts", "seq", "value"]
    column, newest = None, None
    for batch in batches:
        written = []
        for *key, ts, seq, op, value, expected in zip(*(c.to_pylist() for c in batch.columns)):
            if key != column:
                column, newest = key, None
            if op == "delete":
                newest = None if newest and newest[0] <= ts else newest
                continue
            if op in ("increment", "check_put"):
                if op == "increment":
                    old, delta = 0 if newest is None else _as_integer(newest[1]), _as_integer(value)
                    applies, value = old is not None and delta is not None, str((old or 0) + (delta or 0))
                else:
                    applies = expected == (newest[1] if newest else None)
                if not applies:
                    continue
                ts = max(ts, newest[0]) if newest else ts
                written.append((*key, ts, seq, value))
            if newest is None or ts >= newest[0]:
                newest = (ts, value)
        types = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.string()]
        columns = zip(*written) if written else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _deletes_by_column(deletes: DataFrame, columns: DataFrame) -> DataFrame:
    """Each delete once per column of ``columns`` that it covers."""
    rk = ["tbl", "row_key"]
    rows = deletes.where(F.col("family").isNull()).select(*rk, "ts", "seq").join(columns, rk)
    families = (deletes.where(F.col("family").isNotNull() & F.col("qualifier").isNull())
                .select(*rk, "family", "ts", "seq").join(columns, [*rk, "family"]))
    single = (deletes.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
              .join(columns, [*rk, "family", "qualifier"], "left_semi"))
    picked = [*rk, "family", "qualifier", "ts", "seq"]
    return rows.select(picked).unionByName(families.select(picked)).unionByName(single.select(picked))


def _outlive_deletes(versions: DataFrame, deletes: DataFrame, range_width: int) -> DataFrame:
    """The versions that no later delete of their row, family or column reaches.

    Each version looks for deletes in these three places.  There, the greatest time of
    any later delete is a running maximum: within a range of seq, and over the ranges
    after it, so that no task holds all of a busy row.
    """
    scope = ["tbl", "row_key", "level", "fam", "qual"]
    none, columns = F.lit(""), versions.columns

    def place(level: int, family: Column, qualifier: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), family.alias("fam"), qualifier.alias("qual"))

    family, qualifier = F.col("family"), F.col("qualifier")
    looking = versions.select("tbl", "row_key", F.explode(F.array(
        place(0, none, none), place(1, family, none), place(2, family, qualifier))).alias("at"), "seq",
        F.struct(*columns).alias("version"), F.lit(None).cast("long").alias("cut"))
    where = F.when(family.isNull(), place(0, none, none)).when(qualifier.isNull(), place(1, family, none)) \
        .otherwise(place(2, family, qualifier))
    met = looking.unionByName(deletes.select("tbl", "row_key", where.alias("at"), "seq", F.col("ts").alias("cut")),
                              allowMissingColumns=True)
    met = met.select("tbl", "row_key", "at.*", F.floor(F.col("seq") / F.lit(range_width)).alias("part"), "seq", "version", "cut")
    later = Window.partitionBy(*scope, "part").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = Window.partitionBy(*scope).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    after = met.groupBy(*scope, "part").agg(F.max("cut").alias("most")).select(*scope, "part", F.max("most").over(ranges).alias("after"))
    cuts = (met.withColumn("cut", F.max("cut").over(later)).where("version IS NOT NULL").join(after, [*scope, "part"])
            .groupBy("version").agg(F.max(F.greatest("cut", "after")).alias("cut")))
    return cuts.where("cut IS NULL OR version.ts > cut").select("version.*")


def apply_mutations(cells: DataFrame, log: DataFrame, range_width: int = SEQ_RANGE) -> DataFrame:
    """Apply a mutation log (``op`` in put, delete, increment, check_put) to a
    store in seq order; returns every surviving version.

    The store's cells precede the log.  A put writes a version at its ts; a delete
    removes the versions that exist before it in its row, family or column with ts
    up to its own.  An increment writes the newest value (0 if absent) plus its own,
    unless either isn't an integer; a check-and-put writes when the newest value
    equals the expected one.  These two write at the greater of their own ts and the
    column's newest, and a write replaces a version of the same ts.  Writes that lack
    a family, qualifier or value do nothing.

    A counter depends on its own mutations and the deletes that cover it, which are
    replayed in order.  Other versions only need the greatest later delete of their row,
    family and column, and stored ones the greatest of all.
    """
    keys = ["tbl", "row_key", "family", "qualifier"]
    spark = cells.sparkSession
    ship_package(spark)
    log = log.select(*keys, "ts", "seq", "op", "value", "expected")
    deletes = log.where(F.col("op") == "delete")
    writes = log.where((F.col("op") != "delete") & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
                       & F.col("value").isNotNull())
    counters = writes.where(F.col("op").isin("increment", "check_put")).select(*keys).distinct()
    covering = _deletes_by_column(deletes, counters)

    stored = latest_cells(cells.join(counters, keys, "left_semi"))
    missing = F.lit(None).cast("string")
    events = (stored.select(*keys, "ts", F.lit(None).cast("bigint").alias("seq"), F.lit("put").alias("op"), "value",
                            missing.alias("expected"))
              .unionByName(writes.join(counters, keys, "left_semi"))
              .unionByName(covering.select(
                  *keys, "ts", "seq", F.lit("delete").alias("op"), missing.alias("value"), missing.alias("expected"))))
    schema = "tbl string, row_key string, family string, qualifier string, ts bigint, seq bigint, value string"
    # Stored versions have no seq here and sort first.
    counted = events.repartition(*keys).sortWithinPartitions(*keys, "seq").mapInArrow(_replay_columns, schema)

    versions = writes.where(F.col("op") == "put").select(*keys, "ts", "seq", "value").unionByName(counted)
    kept = _outlive_deletes(versions, deletes, range_width)
    old = delete_cells(cells.select(*keys, "ts", "seq", "value"), deletes.select(*keys, "ts"))
    # Log writes replace stored versions of the same ts whatever the two seqs are.
    stamped = old.withColumn("logged", F.lit(0)).unionByName(kept.withColumn("logged", F.lit(1)))
    newest = F.max(F.struct("logged", "seq", "value")).alias("version")
    return stamped.groupBy(*keys, "ts").agg(newest).select(*keys, "ts", "version.seq", "version.value")


def publish_bucketed(cells: DataFrame, table: str, buckets: int, mode: str = "errorifexists") -> str:
    """Publish cells as a catalog table bucketed and sorted by row.

    Operators keyed by row or by column (latest versions, version windows, row
    filters, delete joins, the mutation log) then read the cells already
    clustered by row, so only the smaller side of their joins is shuffled.
    Choose ``buckets`` so each bucket holds a few hundred megabytes.
    """
    rk = row_keys(cells)
    (cells.write.mode(mode).format("parquet").options(**lookup_options(["row_key"])).bucketBy(buckets, *rk)
     .sortBy(*column_keys(cells), "ts").saveAsTable(table))
    return table

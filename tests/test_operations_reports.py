"""Reports that join several tables to say what needs attention."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import delimited, flights, incidents, sensors, store, trade_files, trades
from tests.oracle import assert_same_rows

CASES = [(flights.missed_connections, flights.MISSED_CONNECTIONS_SQL), (sensors.alerts_since_service, sensors.ALERTS_SINCE_SERVICE_SQL),
         (store.cart_stock_check, store.CART_STOCK_CHECK_SQL),
         (delimited.delimited_files_load, delimited.DELIMITED_FILES_LOAD_SQL),
         (sensors.service_history_by_program, sensors.SERVICE_HISTORY_SQL),
         (incidents.street_incidents, incidents.STREET_INCIDENTS_SQL), (trades.symbol_co_movement, trades.SYMBOL_CO_MOVEMENT_SQL)]


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_trade_tape_holds_every_trade_in_order(spark, tables):
    tape = trade_files.trade_tape(spark, tables)
    stored, landed = spark.read.parquet(f"{tables}/trades.parquet"), trade_files.trade_file_ingest(spark, tables)
    assert tape.groupBy("source").count().collect().__len__() == 2 and tape.count() == stored.count() + landed.count()
    good = tape.where("time_ms >= 0")
    assert good.where("CAST(time_key AS bigint) != time_ms OR CAST(reverse_key AS bigint) != 9223372036854775807 - time_ms "
                      "OR length(time_key) != 19 OR length(reverse_key) != 19").count() == 0
    cents = stored.select("symbol", F.round(F.col("price").cast("double") * 100).cast("bigint").alias("price_cents"), "volume", "time_ms")
    assert tape.where("source = 'table'").select(cents.columns).exceptAll(cents).count() == 0


@pytest.mark.parametrize("which", ["tables", "tables_odd"])
def test_changes_lead_from_the_old_store_to_the_new(spark, request, which):
    folder = request.getfixturevalue(which)
    keys = ["tbl", "row_key", "family", "qualifier"]
    before, after = ({tuple(r[k] for k in keys): r["value"] for r in store.C.latest_cells(cells).collect()}
                     for cells in (store.store_cells(spark, folder), store.apply_store_mutations(spark, folder)))
    changes = store.store_changes(spark, folder).collect()
    for row in changes:
        column = tuple(row[k] for k in keys)
        assert row["old_value"] == before.get(column) and row["old_value"] != row["new_value"]
        assert row["change"] == ("added" if column not in before else "removed" if column not in after else "changed")
        before[column] = row["new_value"]
        if row["change"] == "removed":
            del before[column]
    assert before == after and {r["change"] for r in changes} == {"added", "removed", "changed"}

"""Every named job, for running jobs by name (see ``python -m tessera``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import (
    auctions,
    delimited,
    flights,
    hourly,
    incidents,
    ledgers,
    models,
    ratings,
    routes,
    sensor_streams,
    sensors,
    store,
    trade_files,
    trades,
    universities,
    voters,
    weather,
)

_MODULES = (auctions, delimited, flights, hourly, incidents, ledgers, models, ratings, routes, sensor_streams,
            sensors, store, trade_files, trades, universities, voters, weather)

# Helpers in the plan modules that are not jobs of their own.
_NOT_JOBS = {"flights", "bids", "incidents", "ratings", "movies", "readings", "pumps", "maintenance",
             "store_cells", "mutations", "trades", "tall_cells", "flat_cells", "wind_rows",
             "location_rows", "temperature_rows", "scored_test_ratings", "trained_recommender", "landed_lines",
             "register_sensor_pump_view", "latest_store_cells", "sorted_tall_cells",
             "sorted_flat_cells"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to function ``(spark, tables_dir) -> DataFrame``."""
    import inspect

    found: dict = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    found["latest_cells"] = store.latest_store_cells
    return found

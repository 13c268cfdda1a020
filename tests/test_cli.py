import os
import tempfile

from tessera.__main__ import main
from tessera.plans.catalog import jobs


def test_catalog_lists_jobs():
    names = jobs()
    assert "latest_cells" in names and "airport_pagerank" in names
    assert "landed_lines" not in names


def test_run_job_by_name(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-cli-", dir="/tmp"), "rows")
    assert main(["run", "count_store_rows", "--tables", tables, "--output", out]) == 0
    assert {r.tbl for r in spark.read.parquet(out).collect()} == {"cart", "customer", "inventory"}

import os

from tessera.session import fresh_path, ship_package, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert folder == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_fresh_paths_are_new_and_below_the_shared_folder(spark):
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
    local = a[len("file:"):] if a.startswith("file:") else a
    assert not os.path.exists(local)


def test_package_is_shipped_once(spark):
    ship_package(spark)
    ship_package(spark)
    folder = shared_dir(spark)
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    app = spark.sparkContext.applicationId
    zips = [f for f in os.listdir(folder) if f.startswith(f"tessera-{app}-") and f.endswith(".zip")]
    assert len(zips) == 1

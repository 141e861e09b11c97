"""Session helpers: the checkpoint folder comes from the session; temporary settings are restored."""

from __future__ import annotations

from quarry.session import checkpoint_root, run_folder, warehouse_root
from quarry.sinks.tables import session_conf


def test_checkpoint_root_uses_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_run_folders_are_fresh_and_below_the_warehouse(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(warehouse_root(spark))


def test_session_conf_restores_settings(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "dynamic", "spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        assert spark.conf.get(key) == "dynamic"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"

"""Session helpers: shared folders and cluster settings."""

from __future__ import annotations

from perrong.session import cluster_conf, run_dir, shared_dir


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(100 * (1 << 40), 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = cluster_conf(1 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_run_dirs_are_new_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))

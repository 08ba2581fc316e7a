from stratum.session import conf, run_dir, scale_settings, shared_root


def test_scale_settings_size_partitions():
    s = scale_settings(100 * 1024**4, cores=8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 50000
    assert scale_settings(10, cores=8)["spark.sql.shuffle.partitions"] == "16"
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_dirs_are_fresh_and_under_the_shared_root(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark))


def test_conf_restores_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with conf(spark, spark__sql__shuffle__partitions=3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

"""Session helpers."""

from storelens.session import recommended_settings, shared_dir


def test_recommended_settings_scale_with_input():
    small = recommended_settings(1 << 30, total_cores=8)
    large = recommended_settings(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16  # two waves of 8 cores
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 256 << 20


def test_shared_dir_uses_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured in shared_dir(spark)

from legstats.session import recommended_settings


def test_settings_scale_with_input_and_cores():
    small = recommended_settings(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = recommended_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

import datetime as dt

from pyspark.sql import functions as F

from streamvault.session import conf_set, parse_utc, utc_micros, utc_timestamp, work_root


def test_utc_literals(spark):
    assert parse_utc("2024-03-01 10:00:00") == dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    assert parse_utc("2024-03-01T11:00:00+01:00") == dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    assert utc_micros("1970-01-01 00:00:01.5") == 1_500_000
    row = spark.range(1).select(utc_timestamp("2025-04-01 00:00:00").alias("t")).first()
    assert row["t"] == dt.datetime(2025, 4, 1)


def test_conf_set_restores(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    with conf_set(spark, key, "true"):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key, None) == before


def test_work_root_is_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root and not root.endswith("/")
    assert spark.range(3).select(F.lit(root)).count() == 3

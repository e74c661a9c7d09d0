from streamvault.plans import cli
from streamvault.sources.tables import TableStore


def test_stages_run_in_order_and_failures_exit_nonzero(spark, sf0001, scratch):
    base = ["--catalog", "main", "--env", "dev", "--base", scratch, "--config", sf0001]
    assert cli.main(["bronze", *base, "--feeds", sf0001]) == 0
    assert cli.main(["flatten", *base]) == 0
    assert cli.main(["vault", *base]) == 0
    assert cli.main(["gold", *base]) == 0
    dims = TableStore(spark, f"{scratch}/main/dev").read("gold", "dim_policy")
    assert dims.count() > 0
    runs = spark.read.parquet(f"{scratch}/main/dev/audit/pipeline_runs")
    assert {r[0] for r in runs.select("layer").distinct().collect()} == {"bronze", "flatten", "rdv", "gold"}
    assert cli.main(["vault", "--catalog", "main", "--env", "dev", "--base", scratch, "--config", scratch + "/missing"]) == 1


def test_flatten_with_rescue_columns(spark, sf0001, scratch):
    base = ["--catalog", "main", "--env", "dev", "--base", scratch, "--config", sf0001]
    assert cli.main(["bronze", *base, "--feeds", sf0001]) == 0
    assert cli.main(["flatten", *base, "--rescue"]) == 0
    cols = spark.read.parquet(f"{scratch}/main/dev/flatten/customers").columns
    assert cols[-2:] == ["_corrupt_record", "_rescued_data"]
    assert cli.main(["vault", *base]) == 0


def test_flatten_partitioned_by_arrival_day(spark, sf0001, scratch):
    import os

    base = ["--catalog", "main", "--env", "dev", "--base", scratch, "--config", sf0001]
    assert cli.main(["bronze", *base, "--feeds", sf0001]) == 0
    assert cli.main(["flatten", *base, "--partition-by-day"]) == 0
    path = f"{scratch}/main/dev/flatten/claims"
    assert any(d.startswith("ingest_date=") for d in os.listdir(path))
    flat = spark.read.parquet(path)
    bad = flat.where("ingest_date <> to_date(kafka_timestamp)").count()
    assert bad == 0 and flat.count() == spark.read.parquet(f"{sf0001}/feed_claims.parquet").count()
    assert cli.main(["vault", *base]) == 0
    assert cli.main(["gold", *base]) == 0


def test_incremental_refresh_twice(spark, sf0001, scratch):
    base = ["--catalog", "main", "--env", "dev", "--base", scratch, "--config", sf0001, "--feeds", sf0001, "--incremental"]
    assert cli.main(["refresh", *base]) == 0
    first = TableStore(spark, f"{scratch}/main/dev").read("gold", "fact_policies").collect()
    assert cli.main(["refresh", *base]) == 0
    again = TableStore(spark, f"{scratch}/main/dev").read("gold", "fact_policies").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    runs = spark.read.parquet(f"{scratch}/main/dev/audit/pipeline_runs").where("layer = 'rdv'")
    latest = runs.groupBy("entity").agg({"ended_at": "max"}).count()
    assert latest == 16
    second = runs.orderBy("ended_at").collect()[-16:]
    assert all(r["records_in"] == 0 for r in second)

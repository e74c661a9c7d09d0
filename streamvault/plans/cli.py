"""Run one stage (or the whole refresh) as its own scheduled job.

    python -m streamvault.plans.cli STAGE --catalog CAT --env ENV --base PATH --config DIR
        [--feeds DIR | --kafka-bootstrap HOST:PORT [--kafka-option k=v ...]] [--incremental] [--gate] [--rescue]

STAGE is ``bronze``, ``flatten``, ``vault``, ``gold`` or ``refresh``.  Tables live
under ``<base>/<catalog>/<env>``; read them with a ``TableStore`` of that folder, since gold
tables have versions and compacted tables merged files.  ``--config`` holds
``payload_fields.parquet`` and ``quality_rules.parquet``.  Bronze reads topics
either from envelope files (``--feeds``, files ``feed_<topic>[-<part>].parquet``) or from
a broker.  The process exits with status 1 when the stage fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from streamvault.model import topics_from_fields
from streamvault.operators.quality import rules_from_table
from streamvault.plans.policy_model import vault_model
from streamvault.plans.stages import (
    StageContext,
    StageFailed,
    bronze_stage,
    flatten_stage,
    gold_stage,
    refresh,
    vault_stage,
)
from streamvault.session import configure
from streamvault.sources.feeds import read_table, stream_feed, stream_kafka
from streamvault.sources.tables import TableStore

STAGES = ("bronze", "flatten", "vault", "gold", "refresh")
log = logging.getLogger("streamvault.cli")


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="streamvault", description="Run a streamvault stage job.")
    p.add_argument("stage", choices=STAGES)
    p.add_argument("--catalog", required=True)
    p.add_argument("--env", required=True)
    p.add_argument("--base", required=True, help="root folder of all layers")
    p.add_argument("--config", required=True, help="folder with payload_fields and quality_rules parquet")
    p.add_argument("--feeds", help="folder of envelope files feed_<topic>[-<part>].parquet")
    p.add_argument("--kafka-bootstrap", help="broker list for topic streams")
    p.add_argument("--kafka-option", action="append", default=[], help="extra source option k=v")
    p.add_argument("--load-time", help="load time of hubs and links (UTC; default: now)")
    p.add_argument("--incremental", action="store_true", help="vault: load only flatten rows added since the last run")
    p.add_argument("--gate", action="store_true", help="fail the stage when a CRITICAL quality rule fails")
    p.add_argument("--rescue", action="store_true", help="flatten: keep unusable payload text and undeclared fields")
    p.add_argument("--parse-partitions", type=int, help="flatten: spread each micro-batch over this many tasks before parsing")
    p.add_argument("--partition-by-day", action="store_true", help="flatten: partition tables by arrival day")
    p.add_argument("--max-per-trigger", type=int, help="files (or broker offsets) per micro-batch of bronze, flatten and the incremental vault")
    p.add_argument("--min-partitions", type=int, help="bronze from a broker: Spark tasks per micro-batch at least")
    return p.parse_args(argv)


def sources(spark: SparkSession, args: argparse.Namespace, topics: list[str]):
    if args.kafka_bootstrap:
        options = dict(kv.split("=", 1) for kv in args.kafka_option)
        return {
            t: (lambda t=t: stream_kafka(spark, args.kafka_bootstrap, t, options, args.max_per_trigger, args.min_partitions))
            for t in topics
        }
    if not args.feeds:
        raise SystemExit("bronze needs --feeds or --kafka-bootstrap")
    return {t: (lambda t=t: stream_feed(spark, args.feeds, t, args.max_per_trigger)) for t in topics}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    load_time = args.load_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None).isoformat(sep=" ")
    model = vault_model(topics_from_fields(read_table(spark, args.config, "payload_fields")))
    rules = rules_from_table(read_table(spark, args.config, "quality_rules"))
    store = TableStore(spark, f"{args.base.rstrip('/')}/{args.catalog}/{args.env}")
    ctx = StageContext(spark, store, model, rules, load_time=load_time, parse_partitions=args.parse_partitions)
    if args.stage == "bronze":
        result = bronze_stage(ctx, sources(spark, args, ctx.topics()))
    elif args.stage == "flatten":
        result = flatten_stage(ctx, args.max_per_trigger, gate=args.gate, rescue=args.rescue, partition_by_day=args.partition_by_day)
    elif args.stage == "vault":
        result = vault_stage(ctx, incremental=args.incremental, gate=args.gate, max_files_per_trigger=args.max_per_trigger)
    elif args.stage == "gold":
        result = gold_stage(ctx, gate=args.gate)
    else:
        result = refresh(ctx, sources(spark, args, ctx.topics()), incremental=args.incremental, gate=args.gate,
                         max_files_per_trigger=args.max_per_trigger, rescue=args.rescue, partition_by_day=args.partition_by_day)
    result.show(truncate=False)
    failed = [t for t, r in ctx.stream_runs.items() if r.status != "SUCCESS"]
    if failed:
        raise StageFailed(f"bronze landing failed for {failed}")


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = configure(SparkSession.builder.appName(f"streamvault-{args.stage}").getOrCreate())
    try:
        run(spark, args)
        return 0
    except Exception as exc:
        log.error("stage %s failed: %s", args.stage, exc)
        return 1


if __name__ == "__main__":
    sys.exit(main())

"""Run jobs from a scheduler or shell. Exits with 1 on a failed quality gate or invalid input."""

import argparse
import inspect
import itertools
import logging
import textwrap
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import astuple, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from txlens import catalog
from txlens.detection.investigation import publish_queue
from txlens.functions.grading import MINIMUM_CONFORMITY
from txlens.incremental import backfill, merge, regional, sale_versions
from txlens.incremental.recall import SilverWithLineage
from txlens.incremental.retention import Retention
from txlens.incremental.star import StarSchema
from txlens.models import segments
from txlens.models.registry import MODELS, score_load
from txlens.plans import gate, gold, intake, publish
from txlens.plans.build import STAGES, Build, Outputs, StageNotReady
from txlens.plans.silver import build_silver, clean_and_deduplicate, type_and_flag
from txlens.schema import DELIVERY_SCHEMA, FEED_SCHEMA, FLAGS
from txlens.session import ObjectStore, build_session
from txlens.sources import bronze, deliveries, files
from txlens.sources.landing import read_landed_files
from txlens.sources.scratch import materialize
from txlens.sources.tables import InvalidInput, read_table, write_table
from txlens.streaming.ingest import ArchiveIngest
from txlens.streaming.outflows import FraudOutflows
from txlens.streaming.runner import read_stream
from txlens.streaming.sessions import SenderSessions
from txlens.streaming.silver import SilverUpsert, TopReceivers
from txlens.streaming.windows import QualityWindows, RegionalRiskWindows

log = logging.getLogger(__name__)

_STREAMS = {
    "ingest": (ArchiveIngest, DELIVERY_SCHEMA),
    "silver": (SilverUpsert, FEED_SCHEMA),
    "top-receivers": (TopReceivers, FEED_SCHEMA),
    "quality": (QualityWindows, FEED_SCHEMA),
    "regional-risk": (RegionalRiskWindows, FEED_SCHEMA),
    "sessions": (SenderSessions, FEED_SCHEMA),
    "outflows": (FraudOutflows, FEED_SCHEMA),
}
_MERGED_TABLES = {
    "merge": lambda spark, root: merge.merged_silver(spark, root).read(),
    "sale-versions": sale_versions.stored_versions,
    "load-recallable": lambda spark, root: SilverWithLineage(spark, root).silver.read(),
    "expire": lambda spark, table: Retention(spark, table, table)
    .live.read()
    .drop("row_id"),
}
_INPUT_ARGS = ("input", "silver", "model", "data", "root", "history")


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_TABLE_HELP = "a Parquet location, which has a slash, or a registered name"
_OPTIONS = {
    "--input": {"required": True, "help": f"the incoming data: {_TABLE_HELP}"},
    "--kind": {
        "choices": ["table", "csv", "deliveries", "files"],
        "default": "table",
        "help": "raw rows in a table or CSV, a table of deliveries, or landed .zip and .csv files",
    },
    "--archive": {
        "action": "append",
        "default": [],
        "help": "with --kind csv or files: a ZIP archive of any name, to read in place of a CSV",
    },
    "--member": {"help": "the name of the CSV file inside each archive"},
    "--rejected": {
        "help": "where to list unusable deliveries; without it they fail the job"
    },
    "--silver": {"required": True, "help": f"the Silver table: {_TABLE_HELP}"},
    "--report": {"required": True, "help": "the JSON file of the quality report"},
    "--output": {"required": True, "help": "where to write"},
    "--minimum": {
        "type": float,
        "default": MINIMUM_CONFORMITY,
        "help": "the gate, in percent",
    },
    "--stage": {
        "action": "append",
        "choices": STAGES,
        "help": "run only the stages named",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the stages whose output is current",
    },
    "--place": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("STAGE", "URI"),
        "help": "write a stage's output here and not under --output",
    },
    "--name": {"required": True, "help": "the catalog name to register"},
    "--history": {"help": f"Silver rows to start a new table from: {_TABLE_HELP}"},
    "--interval": {
        "help": "such as '5 minutes'; without it the job stops once it has caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "--delivery": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "the ids to recall",
    },
    "--cold": {"required": True, "help": "where the expired rows go"},
    "--watchlist": {
        "required": True,
        "help": f"the addresses whose rows stay: {_TABLE_HELP}",
    },
    "--cutoff": {
        "required": True,
        "type": _parse_timestamp,
        "help": "an ISO time, UTC unless it says",
    },
    "--load": {
        "required": True,
        "type": int,
        "help": "the number of this load, from 1",
    },
    "--root": {
        "required": True,
        "help": "the --output of the job that keeps the table",
    },
    "--model": {
        "required": True,
        "help": "the folder of the saved model; a new one for training",
    },
    "--assessment": {"help": "a JSON file for how the model did on this load"},
    "--train": {"action": "store_true", "help": "fit and save the model first"},
    "--data": {
        "required": True,
        "help": "the folder that holds each table as NAME.parquet",
    },
    "job": {"choices": list(_STREAMS)},
    "target": {"choices": list(MODELS)},
    "keeper": {"choices": [*_MERGED_TABLES, *_STREAMS]},
    "query": {"help": "one of the names that `txlens list` shows"},
}
_LANDING_OPTIONS = ("--input", "--kind", "--archive", "--member")
_BRONZE_OPTIONS = (*_LANDING_OPTIONS, "--rejected")
_TRIGGER_OPTIONS = ("--interval", "--files-per-batch")

Handler = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _check_inputs_not_overwritten(
    spark: SparkSession, args: argparse.Namespace, *outputs: str
) -> None:
    """Raise if writing `outputs` or the command's side outputs would overwrite an input."""
    arg_values = vars(args)
    input_paths = filter(
        None, [*map(arg_values.get, _INPUT_ARGS), *arg_values.get("archive", [])]
    )
    output_paths = filter(
        None, [*outputs, arg_values.get("rejected"), arg_values.get("assessment")]
    )
    for output, source in itertools.product(output_paths, input_paths):
        if files.contains(spark, output, source):
            raise InvalidInput(f"writing {output} would destroy the input {source}")


def _validate_output_path(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return `--output` after checking that overwriting it would not destroy an input."""
    _check_inputs_not_overwritten(spark, args, args.output)
    return args.output


def _read_landing_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kind == "files":
        return read_landed_files(spark, args.input, args.archive)
    return read_table(spark, args.input)


def _create_bronze_source(
    spark: SparkSession, args: argparse.Namespace
) -> bronze.Bronze:
    if args.kind == "table":
        return bronze.TableBronze(spark, args.input)
    if args.kind != "csv":
        member = args.member or deliveries.DEFAULT_MEMBER
        source = bronze.DeliveryBronze(
            _read_landing_data(spark, args), args.rejected, member
        )
    elif len(args.archive) > 1:
        raise InvalidInput("an export has one archive; load several with --kind files")
    elif args.archive:
        source = bronze.open_export(spark, args.input, args.archive[0], args.member)
    else:
        source = bronze.CsvBronze(spark, args.input)
    if isinstance(source, bronze.DeliveryBronze):
        args.cleanup.callback(source.close)
    return source


@_command(
    "build", *_BRONZE_OPTIONS, "--output", "--place", "--minimum", "--stage", "--resume"
)
def _build(spark, args):
    """Build Silver and the quality report, and both Gold tables if the gate passes."""
    outputs = replace(Outputs.under(args.output), **dict(args.place))
    _check_inputs_not_overwritten(spark, args, *astuple(outputs))
    Build(spark, _create_bronze_source(spark, args), outputs, args.minimum).run(
        args.stage or STAGES, args.resume
    )


@_command("silver", *_BRONZE_OPTIONS, "--output")
def _silver(spark, args):
    """Cast, flag and deduplicate raw transactions, and overwrite Silver."""
    output = _validate_output_path(spark, args)
    build_silver(_create_bronze_source(spark, args).rows(), output)


@_command("gate", *_BRONZE_OPTIONS, "--silver", "--report", "--minimum")
def _quality_gate(spark, args):
    """Save the Silver quality report, and fail if conformity is below the threshold."""
    _check_inputs_not_overwritten(spark, args, args.report)
    gate.run_gate(
        spark,
        args.silver,
        _create_bronze_source(spark, args),
        args.report,
        args.minimum,
    )


@_command("regional-risk", "--silver", "--output")
def _regional_risk(spark, args):
    """Publish the mean risk score of each region."""
    output = _validate_output_path(spark, args)
    gold.publish_regional_risk(spark, args.silver, output).show(truncate=False)


@_command("top-receivers", "--silver", "--output")
def _top_receivers(spark, args):
    """Publish the top three receivers by latest valid sale amount."""
    output = _validate_output_path(spark, args)
    gold.publish_top_receivers(spark, args.silver, output).show(truncate=False)


@_command("load-deliveries", *_LANDING_OPTIONS, "--output", "--minimum")
def _load_deliveries(spark, args):
    """Run the quality gate per delivery, loading those that pass and quarantining the rest."""
    outputs = (
        files.join_path(args.output, name) for name in ("silver", "reports", "rejected")
    )
    _check_inputs_not_overwritten(spark, args, *outputs)
    member = args.member or deliveries.DEFAULT_MEMBER
    intake.load_gated_deliveries(
        _read_landing_data(spark, args), args.output, args.minimum, member
    )


@_command("publish", "--silver", "--output", "--name")
def _publish(spark, args):
    """Write Silver partitioned by day and register it in the catalog."""
    output = _validate_output_path(spark, args)
    publish.publish_to_catalog(read_table(spark, args.silver), output, args.name)


@_command("quarantine", "--silver", "--output")
def _quarantine(spark, args):
    """Split Silver into clean, flagged and undecided tables."""
    output = _validate_output_path(spark, args)
    publish.quarantine_flagged(read_table(spark, args.silver), output).show(
        3 ** len(FLAGS)
    )


@_command("merge", "--input", "--output", "--history")
def _merge(spark, args):
    """Upsert raw transactions into a stored Silver table."""
    if args.history:
        merge.import_history(read_table(spark, args.history), args.output)
    merge.merge_messages(read_table(spark, args.input), args.output)


@_command("backfill", "--input", "--output")
def _backfill(spark, args):
    """Backfill late-arriving raw transactions into a Silver table partitioned by day."""
    backfill.backfill_days(read_table(spark, args.input), args.output)


@_command("refresh-regional-risk", "--input", "--output")
def _refresh_regional_risk(spark, args):
    """Write a version of the regional risk table for each load day in the input messages."""
    regional.refresh_regional_risk(read_table(spark, args.input), args.output)


@_command("sale-versions", "--input", "--output", "--history")
def _sale_versions(spark, args):
    """Merge raw sales into the version history of each receiver's latest sale."""
    if args.history:
        sale_versions.merge_sales(read_table(spark, args.history), args.output)
    sale_versions.merge_sales(type_and_flag(read_table(spark, args.input)), args.output)


@_command("load-recallable", *_BRONZE_OPTIONS, "--output")
def _load_recallable(spark, args):
    """Load deliveries into a Silver table with row-level lineage."""
    if args.kind not in ("deliveries", "files"):
        raise InvalidInput(
            "only deliveries and files can be recalled; name their --kind"
        )
    _check_inputs_not_overwritten(spark, args)
    versions_df = materialize(
        intake.clean_per_delivery(_create_bronze_source(spark, args).rows()), "versions"
    )
    SilverWithLineage(spark, args.output).load(versions_df)


@_command("recall", "--root", "--delivery")
def _recall(spark, args):
    """Roll back deliveries, restoring the duplicates that their rows had superseded."""
    delivery_ids_df = spark.range(1).select(
        explode(lit(args.delivery)).alias("delivery_id")
    )
    SilverWithLineage(spark, args.root).recall(delivery_ids_df).groupBy(
        "recall_action"
    ).count().show()


@_command("expire", "--output", "--cold", "--watchlist", "--cutoff", "--history")
def _expire(spark, args):
    """Move rows older than the cutoff from the live table at --output to cold storage."""
    retention = Retention(spark, args.output, args.cold)
    if args.history:
        retention.start_from(read_table(spark, args.history))
    counts_df = retention.expire(read_table(spark, args.watchlist), args.cutoff)
    counts_df.groupBy("outcome").sum("row_count").show()


@_command("star", "--silver", "--output", "--load")
def _star(spark, args):
    """Load Silver into a fact table and an address dimension with stable keys."""
    StarSchema(spark, args.output).load(read_table(spark, args.silver), args.load)


@_command("investigate", "--silver", "--output")
def _investigate(spark, args):
    """Run the fraud detectors, and publish their alerts and a ranked queue of cases."""
    _check_inputs_not_overwritten(
        spark, args, *(files.join_path(args.output, n) for n in ("alerts", "queue"))
    )
    publish_queue(read_table(spark, args.silver), args.output)


@_command("stream", "job", "--input", "--output", *_TRIGGER_OPTIONS)
def _stream(spark, args):
    """Run a streaming job on the Parquet files that land in a directory."""
    job_cls, schema = _STREAMS[args.job]
    stream_df = read_stream(spark, args.input, schema, args.files_per_batch)
    job_cls(spark, args.output).start(stream_df, args.interval).awaitTermination()


@_command("export", "keeper", "--root", "--output")
def _export(spark, args):
    """Write the current rows of a merged or streamed table as plain Parquet."""
    if args.keeper in _MERGED_TABLES:
        snapshot_df = _MERGED_TABLES[args.keeper](spark, args.root)
    else:
        job_cls, _ = _STREAMS[args.keeper]
        snapshot_df = job_cls(spark, args.root).result()
    write_table(snapshot_df, _validate_output_path(spark, args))


@_command("train", "target", "--silver", "--model")
def _train(spark, args):
    """Train a model on Silver and save it."""
    MODELS[args.target].train(read_table(spark, args.silver), args.model)


@_command("score", "target", *_BRONZE_OPTIONS, "--model", "--output", "--assessment")
def _score(spark, args):
    """Clean raw transactions and score them with a saved model."""
    output = _validate_output_path(spark, args)
    batch_df = clean_and_deduplicate(_create_bronze_source(spark, args).rows())
    score_load(MODELS[args.target], batch_df, args.model, output, args.assessment)


@_command("segments", "--silver", "--model", "--train", "--output")
def _segments(spark, args):
    """Assign each sender to a behavioural segment."""
    output = _validate_output_path(spark, args)
    features_df = materialize(
        segments.sender_features(read_table(spark, args.silver)), "senders"
    )
    if args.train:
        segments.train_segments(features_df, args.model)
    write_table(segments.assign_segments(features_df, args.model), output)


@_command("query", "query", "--data", "--output")
def _query(spark, args):
    """Run a named query over a data directory and write its result."""
    output = _validate_output_path(spark, args)
    write_table(catalog.find_query(args.query)(spark, args.data), output)


def _format_query_list() -> str:
    return "".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}\n\n"
        for name, query in catalog.named_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txlens", description=__doc__)
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// URIs"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    commands.add_parser("list", help="Show what each named query returns, and why.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_list(), end="")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txlens").setLevel(logging.INFO)
    store = ObjectStore(args.s3_endpoint) if args.s3_endpoint else None
    try:
        with ExitStack() as args.cleanup:
            args.handler(build_session(f"txlens {args.command}", store), args)
    except (
        gate.QualityGateFailed,
        InvalidInput,
        StageNotReady,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0

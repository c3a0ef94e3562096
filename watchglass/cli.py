"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchglass.jobs import (
    alerting,
    backfill,
    bus,
    change_log,
    dictionaries,
    dimensions,
    extraction,
    listings,
    loaders,
    profiles,
    reconciliation,
    reports,
    retention,
    reviews,
    rules,
    traffic,
    training,
)
from watchglass.jobs.result import JobResult
from watchglass.session import build_session
from watchglass.sources.feeds import START_MODES, Start
from watchglass.sources.lines import read_lines
from watchglass.sources.tables import read_table
from watchglass.streaming.runner import LIVE_SETTINGS, RUN_UNTIL_MODES, StreamSettings

COMMANDS: dict[str, Callable[..., JobResult]] = {
    "extract-mentions": extraction.extract_mentions,
    "score-merchants": extraction.score_merchants,
    "summarise-complaints": extraction.summarise_complaints,
    "match-descriptions": extraction.match_descriptions,
    "watch-risk": alerting.watch_risk,
    "watch-risk-levels": alerting.watch_risk_levels,
    "score-live-listings": alerting.score_with_live_listings,
    "watch-sanctioned": alerting.watch_sanctioned,
    "watch-payments": alerting.watch_payments,
    "watch-entities": rules.watch_entities,
    "extract-facts": rules.extract_facts,
    "summarise-payment-days": rules.summarise_payment_days,
    "review-account-days": rules.review_account_days,
    "update-entities": dimensions.update_entities,
    "update-sanctioned-names": dimensions.update_sanctioned_names,
    "update-sanctioned-lookup": dimensions.update_sanctioned_lookup,
    "retain-sanctioned": retention.retain_sanctioned,
    "update-relations": dimensions.update_relations,
    "update-network": dimensions.update_network,
    "update-profiles": profiles.update_profiles,
    "ingest-changes": change_log.ingest_changes,
    "route-changes": change_log.route_changes,
    "replicate-table": change_log.replicate_table,
    "decode-transactions": bus.decode_transactions,
    "decode-complaints": bus.decode_complaints,
    "screen-text-messages": bus.screen_text_messages,
    "receive-messages": bus.receive_messages,
    "publish-mentions": bus.publish_mentions,
    "forward-to-kafka": bus.forward_to_kafka,
    "count-daily-mentions": traffic.count_daily_mentions,
    "track-heavy-hitters": traffic.track_heavy_hitters,
    "drop-resent-payments": traffic.drop_resent_payments,
    "profile-companies": traffic.profile_companies,
    "join-recent-payments": traffic.join_recent_payments,
    "log-feed-progress": traffic.log_feed_progress,
    "publish-complaint-files": loaders.publish_complaint_files,
    "publish-sanctions-files": loaders.publish_sanctions_files,
    "ingest-complaint-files": loaders.ingest_complaint_files,
    "ingest-card-files": loaders.ingest_card_files,
    "reconcile-deliveries": reconciliation.reconcile_deliveries,
    "onboard-sanctions": listings.onboard_sanctions,
    "screen-against-lists": listings.screen_against_lists,
    "load-sanction-lists": dictionaries.load_sanction_lists,
    "build-sanctions-dictionary": dictionaries.build_sanctions_dictionary,
    "load-dictionary": dictionaries.load_dictionary,
    "extend-dictionary": dictionaries.extend_dictionary,
    "backfill-alerts": backfill.backfill_alerts,
    "score-days": backfill.score_days,
    "restate-scores": backfill.restate_scores,
    "build-entity-history": backfill.build_entity_history,
    "archive-payments": backfill.archive_payments,
    "review-entity-risk": reviews.review_entity_risk,
    "build-alert-cases": reviews.build_alert_cases,
    "model-card-fraud": training.model_card_fraud,
    "model-disputes": training.model_disputes,
    "model-categories": training.model_categories,
    "report": reports.write_report,
}

# Line tables that require a label for each input path, mapped to the label column.
_LINE_LABELS = {"sanction_lines": "list_code", "dictionary_lines": "layout"}
_FEED_HELP = "Parquet table; for a streaming job also topic:<folder> or kafka://<servers>/<topic>"
_HELP = {
    **dict.fromkeys(
        (
            "payments",
            "complaints",
            "mentions",
            "entity_updates",
            "messages",
            "change_log",
        ),
        _FEED_HELP,
    ),
    "out": "this job's own folder for outputs, state and checkpoints",
    "dictionary": "Parquet table of watch terms, or the dictionary that a dictionary job wrote",
    "listings": "Parquet table of entity updates, or the folder of a job that keeps the sanctioned names",
    "cut_off": "first UTC time to score, as 'yyyy-MM-dd HH:mm:ss'; earlier rows are for training",
    "data_dir": "folder of <table>.parquet inputs",
    "registry": "JSON list of objects with a database, a table, its columns and optionally a UTC time since",
}
# Parameters that accept user-defined hooks, passed on the command line as module:attribute.
_HOOK_PARAMETERS = ("rule", "extractor", "summary")
_STREAM_OPTIONS = {
    "trigger_seconds": (int, "seconds between batches, and so between checkpoints"),
    "batch_limit": (int, "most files, or Kafka offsets, per batch"),
    "disorder_ms": (int, "how far behind the newest event a row may arrive"),
    "remember_ids": (
        str,
        "how long to recognise a redelivered message, such as '7 days'",
    ),
    "forget_after_ms": (
        int,
        "event time after which an idle entity loses its history of sliding windows",
    ),
    "history_file_bytes": (
        int,
        "with --until drained, sort a large table into files of this size and replay those",
    ),
    "retries": (int, "restarts after a failure"),
    "retry_seconds": (float, "pause before a restart"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="watchglass", description="Financial-entity monitoring jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> JobResult:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = COMMANDS[arguments.pop("command")]
    if "until" in arguments:
        try:
            start = Start(arguments.pop("mode"), arguments.pop("timestamp"))
        except ValueError as error:
            parser.error(str(error))
        arguments["settings"] = StreamSettings(
            start, **{name: arguments.pop(name) for name in ("until", *_STREAM_OPTIONS)}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchglass").setLevel(logging.INFO)
    spark = build_session()
    line_dfs = {
        name: _read_deliveries(spark, name, value)
        for name, value in arguments.items()
        if name.endswith("_lines")
    }
    result = job(spark, **{**arguments, **line_dfs})
    print(json.dumps(result.figures))
    return result


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_flag(parameter.name)
    default = parameter.default
    if parameter.name == "settings":
        _add_stream_options(subparser.add_argument_group("streaming"))
    elif parameter.name.endswith("_lines"):
        label = (
            f"{_LINE_LABELS[parameter.name].upper()}="
            if parameter.name in _LINE_LABELS
            else ""
        )
        help_text = "text files in reading order, or one .parquet table of lines"
        subparser.add_argument(
            flag, required=True, nargs="+", metavar=f"{label}PATH", help=help_text
        )
    elif parameter.name in _HOOK_PARAMETERS:
        help_text = f"a {parameter.annotation} of your own"
        subparser.add_argument(
            flag,
            default=default,
            type=_import_object,
            metavar="MODULE:NAME",
            help=help_text,
        )
    elif default is parameter.empty:
        subparser.add_argument(flag, required=True, help=_HELP.get(parameter.name))
    elif isinstance(default, bool):
        subparser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    else:
        option_type = str if default is None else type(default)
        subparser.add_argument(
            flag, default=default, type=option_type, help="default: %(default)s"
        )


def _add_stream_options(group) -> None:
    group.add_argument(
        "--mode",
        choices=START_MODES,
        default=LIVE_SETTINGS.start.mode,
        help="where to start (%(default)s)",
    )
    group.add_argument(
        "--timestamp",
        metavar="'yyyy-MM-dd HH:mm:ss'",
        help="UTC arrival time for --mode timestamp",
    )
    group.add_argument(
        "--until",
        choices=RUN_UNTIL_MODES,
        default=LIVE_SETTINGS.until,
        help="when to end (%(default)s)",
    )
    for name, (option_type, help_text) in _STREAM_OPTIONS.items():
        group.add_argument(
            _to_flag(name),
            type=option_type,
            default=getattr(LIVE_SETTINGS, name),
            help=f"{help_text} (%(default)s)",
        )


def _import_object(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _read_deliveries(
    spark: SparkSession, table: str, path_specs: Sequence[str]
) -> DataFrame:
    if len(path_specs) == 1 and path_specs[0].endswith(".parquet"):
        return read_table(spark, path_specs[0], table)

    def read_input(index: int, path_spec: str) -> DataFrame:
        first_id = index << 48
        if table not in _LINE_LABELS:
            return read_lines(spark, path_spec, first_id)
        label, _, path = path_spec.partition("=")
        if not path:
            raise ValueError(f"expected {_LINE_LABELS[table]}=path, got {path_spec}")
        return read_lines(spark, path, first_id).withColumn(
            _LINE_LABELS[table], lit(label)
        )

    return reduce(
        DataFrame.union,
        (read_input(index, path_spec) for index, path_spec in enumerate(path_specs)),
    )

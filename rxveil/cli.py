"""The command line. Salts come from the environment, so they stay out of the shell history."""

import argparse
import inspect
import logging
import os
import sys
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxveil.functions.masking import TokenKey
from rxveil.functions.parsing import declare_date_formats
from rxveil.insights import dashboard
from rxveil.insights.answers import DEFAULT_ROLE
from rxveil.insights.watch_list import member_names
from rxveil.jobs import maintain
from rxveil.jobs.answer import QuestionDesk, answer_and_audit
from rxveil.jobs.ingest import generate_source_files
from rxveil.jobs.member_store import MemberStore
from rxveil.jobs.publish import publish_files
from rxveil.jobs.refresh import RefreshablePublication, refresh_publication
from rxveil.jobs.store_changes import apply_changes
from rxveil.plans.index import reports
from rxveil.schemas import AUDIT_FIELDS, CLAIM_FIELDS, DATE_FIELDS, INPUT_SCHEMAS
from rxveil.session import build_session
from rxveil.sources.location import Location
from rxveil.sources.proofs import verify_proofs, with_proofs
from rxveil.sources.publication import Publication
from rxveil.sources.raw_csv import (
    CsvRules,
    MalformedRecordsError,
    MissingColumnsError,
    scan_raw_csv,
    scan_sources,
)
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.seals import SealedLog, open_seal_store
from rxveil.sources.tables import (
    RawSources,
    create_literal_table,
    read_parquet,
    read_table,
)
from rxveil.streaming import claims
from rxveil.streaming.questions import AnswerStream, ProbingStream
from rxveil.streaming.runner import read_feed
from rxveil.synthetic.generators import DEFAULT_SEED

SALT_VARIABLE = "RXVEIL_SALT"
NEXT_SALT_VARIABLE = "RXVEIL_NEXT_SALT"
CLAIM_STREAMS = ("safe-claims", "plan-spend", "distinct-claims", "daily-quality")
QUESTION_STREAMS = ("answers", "probing")

INPUT_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MissingColumnsError,
    MalformedRecordsError,
)

Arguments = argparse.Namespace


class UsageError(Exception):
    """The command cannot run as it was given."""


class TamperingError(Exception):
    """An audit log or its seals were changed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rxveil").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (UsageError, TamperingError, *INPUT_ERRORS) as problem:
        print(f"rxveil: {problem}", file=sys.stderr)
        return 1
    return 0


def generate(spark: SparkSession, args: Arguments) -> None:
    """Write three synthetic CSV sources with planted defects."""
    generate_source_files(spark, args.members, args.source_dir, args.seed)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Grade, pseudonymise and summarise the CSV sources."""
    publication = publish_files(
        spark,
        args.source_dir,
        args.output_dir,
        _get_token_key(args),
        args.run_time,
        args.format,
        date_formats=_get_date_formats(args),
        csv_rules=_get_csv_rules(args),
        by_month=args.by_month,
        seals_dir=args.seals_dir,
        measured=args.measured,
        min_cell_size=args.min_cell_size,
        changes=(
            read_parquet(spark, args.changes, "member_changes")
            if args.changes
            else None
        ),
    )
    _show(publication.read("ingestion_quality_summary"), args)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Start a publication that takes increments, or apply new claims and member changes to it."""
    key = _get_token_key(args)
    if args.start_from:
        sources = _load_sources(spark, args.start_from, args)
        publication = Publication(
            spark, args.output_dir, args.format, seals_dir=args.seals_dir
        )
        RefreshablePublication.start(sources, publication, key, args.run_time)
    elif not (args.claims or args.changes or args.compact):
        raise UsageError("refresh needs --start-from, --claims, --changes or --compact")
    if args.claims or args.changes:
        delivery = _load_delivery(spark, args) if args.claims else None
        changes = (
            read_parquet(spark, args.changes, "member_changes")
            if args.changes
            else None
        )
        name = f"{args.run_time:%Y%m%dT%H%M%S}"
        refresh_publication(
            spark, args.output_dir, key, name, args.run_time, delivery, changes
        )
    if args.compact:
        publication = Publication.open(spark, args.output_dir)
        RefreshablePublication.open(publication, key).seen_claims.compact()


def bucket(spark: SparkSession, args: Arguments) -> None:
    """Build the safe tables that join without a shuffle, or bring them up to date."""
    key = _get_token_key(args)
    if bool(args.changes) != bool(args.next_dir):
        raise UsageError("--changes and --next-dir go together")
    if args.start_from:
        sources = _load_sources(spark, args.start_from, args)
        MemberStore.build(sources, args.store_dir, key, args.hold_unknown)
    elif not (args.claims or args.changes):
        raise UsageError("bucket needs --start-from, --claims or --changes")
    store = MemberStore(spark, args.store_dir)
    if args.claims:
        store.add_claims(
            f"{args.run_time:%Y%m%dT%H%M%S}", _load_delivery(spark, args), key
        )
    if args.changes:
        changes = read_parquet(spark, args.changes, "member_changes")
        apply_changes(store, changes, args.next_dir, key)


def answer(spark: SparkSession, args: Arguments) -> None:
    """Answer and audit the waiting questions of a Parquet table."""
    questions = read_parquet(spark, args.questions, "questions")
    answers = answer_and_audit(
        questions, args.output_dir, _load_watch_list(spark, args)
    )
    _show(answers.groupBy("intent").count().orderBy("intent"), args)


def ask(spark: SparkSession, args: Arguments) -> None:
    """Answer and audit questions typed on the command line."""
    rows = [
        (None, args.run_time.isoformat(), None, args.role, text)
        for text in args.question
    ]
    questions = create_literal_table(spark, rows, INPUT_SCHEMAS["questions"])
    publication = Publication.open(spark, args.output_dir)
    desk = QuestionDesk(publication, watch_list=_load_watch_list(spark, args))
    answers = desk.answer_batch(f"typed-{uuid.uuid4().hex}", questions)
    answers.drop("question_id").show(len(rows), truncate=False, vertical=True)


def show(spark: SparkSession, args: Arguments) -> None:
    """Print one page of the dashboard."""
    publication = Publication.open(spark, args.output_dir)
    match args.page:
        case "kpis":
            page = dashboard.kpi_cards(publication)
        case "charts":
            page = dashboard.chart_points(publication)
        case "quality":
            page = publication.read("ingestion_quality_summary", missing_ok=True)
        case "policy":
            page = publication.read("phi_pii_classification", missing_ok=True)
        case _:
            log = publication.audit_log.read()
            page = log.orderBy(log["timestamp"].desc(), *AUDIT_FIELDS)
    _show(page, args)


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the members that a change feed deleted from the published safe tables."""
    key = _get_token_key(args)
    changes = read_parquet(spark, args.changes, "member_changes")
    publication = Publication.open(spark, args.output_dir)
    _show(
        maintain.erase_deleted_members(publication, changes, key, args.run_time), args
    )


def rotate(spark: SparkSession, args: Arguments) -> None:
    """Re-key the published safe tables under the next salt."""
    old = _get_token_key(args)
    new = _get_next_token_key(args)
    publication = Publication.open(spark, args.output_dir)
    sources = _load_sources(spark, args.source_dir, args)
    maintain.rotate_tokens(
        publication, sources, old, new, args.crosswalk_dir, args.run_time
    )


def verify(spark: SparkSession, args: Arguments) -> None:
    """Check a sealed audit log, and print its latest seal if nothing was touched."""
    log = _open_sealed_log(spark, args)
    findings = stage_as_parquet(log.verify(args.noted_seal), "findings")
    if not findings.isEmpty():
        _show(findings.orderBy("event_no", "finding"), args)
        raise TamperingError(f"the audit log fails {findings.count()} check(s)")
    print(log.latest().seal)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Write some events of a sealed audit log, with their proofs, to a new Parquet folder."""
    log = _open_sealed_log(spark, args)
    with_proofs(log.read().where(args.where), log).write.parquet(args.extract_dir)


def confirm(spark: SparkSession, args: Arguments) -> None:
    """Check an extract against the seals alone, and print how many events it proves."""
    events = spark.read.parquet(Location(spark, args.extract_dir).pattern)
    checked = verify_proofs(
        events, open_seal_store(Location(spark, args.seals_dir)).read()
    )
    unproven = stage_as_parquet(
        checked.where("NOT is_proven").select("event_no"), "findings"
    )
    if not unproven.isEmpty():
        _show(unproven.orderBy("event_no"), args)
        raise TamperingError(
            f"{unproven.count()} event(s) of the extract are not proven"
        )
    print(events.count())


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    table = "questions" if args.job in QUESTION_STREAMS else "pharmacy_claims"
    feed = read_feed(spark, args.inbox, table, args.files_per_batch)

    def fixed(name: str) -> DataFrame:
        return read_table(spark, _require_option(args, "data_dir"), name)

    match args.job:
        case "safe-claims":
            key = _get_token_key(args)
            job = claims.SafeClaimsStream(
                spark, args.folder, _require_option(args, "quarantine_dir"), key
            )
            inputs = [fixed("members")]
        case "plan-spend":
            job = claims.PlanSpendStream(spark, args.folder)
            inputs = [fixed("members"), fixed("enrollment"), _get_token_key(args)]
        case "distinct-claims":
            job = claims.DistinctClaimsStream(spark, args.folder)
            inputs = []
        case "daily-quality":
            job = claims.DailyQualityStream(spark, args.folder)
            inputs = [fixed("members")]
        case "answers":
            publication = Publication.open(spark, _require_option(args, "output_dir"))
            job = AnswerStream(publication, args.folder)
            inputs = []
        case _:
            job = ProbingStream(spark, args.folder)
            inputs = []
    job.start(feed, *inputs, every=args.every).awaitTermination()


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made report over a folder of Parquet tables."""
    run = reports()[args.name]
    accepted = inspect.signature(run).parameters
    offered = {
        "key": lambda: _get_token_key(args),
        "next_key": lambda: _get_next_token_key(args),
        "run_time": lambda: args.run_time,
        "out_dir": lambda: args.out_dir,
    }
    options = {name: value() for name, value in offered.items() if name in accepted}
    result = run(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result, args)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="identifies the run; repeat it to resume one that was stopped",
    )
    shared.add_argument("--token-length", type=int, default=12, help="in hex digits")
    shared.add_argument(
        "--next-token-length", type=int, default=32, help="after a rotation"
    )
    shared.add_argument(
        "--id-prefix", help="permute the numbers of such ids, so no tokens collide"
    )
    shared.add_argument("--next-id-prefix", help="after a rotation")
    shared.add_argument(
        "--refuse-short", action="store_true", help="refuse incomplete records"
    )
    shared.add_argument(
        "--stray-quotes", action="store_true", help="allow quotes inside fields"
    )
    shared.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="SOURCE=PATTERN",
        help="how a CSV source writes dates, like enrollment=MM/dd/yyyy; may be repeated",
    )
    shared.add_argument("--rows", type=int, default=50, help="how many rows to print")

    parser = argparse.ArgumentParser(
        prog="rxveil", epilog=f"Set {SALT_VARIABLE} to your salt."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__, help=run.__doc__, parents=[shared])
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    options = command(generate, "source_dir")
    options.add_argument("--members", type=int, default=500)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    options = command(publish, "source_dir", "output_dir")
    options.add_argument("--format", choices=("csv", "parquet"), default="csv")
    options.add_argument(
        "--measured", action="store_true", help="measure the compliance score"
    )
    options.add_argument(
        "--by-month", action="store_true", help="partition the safe claims"
    )
    options.add_argument(
        "--seals-dir", help="seal the audit log, and keep the seals here"
    )
    options.add_argument(
        "--min-cell-size", type=int, help="hide figures about fewer members"
    )
    options.add_argument(
        "--changes", help="a Parquet change feed whose deletions are left out"
    )
    options = command(refresh, "output_dir")
    options.add_argument(
        "--start-from", metavar="SOURCE_DIR", help="publish these sources first"
    )
    options.add_argument("--format", choices=("csv", "parquet"), default="csv")
    options.add_argument(
        "--seals-dir", help="seal the audit log, and keep the seals here"
    )
    options.add_argument("--claims", help="a CSV delivery of further claims")
    options.add_argument("--changes", help="a Parquet feed of member changes")
    options.add_argument(
        "--compact", action="store_true", help="merge the deliveries' filters"
    )
    options = command(bucket, "store_dir")
    options.add_argument(
        "--start-from", metavar="SOURCE_DIR", help="build from these sources"
    )
    options.add_argument(
        "--hold-unknown", action="store_true", help="let rows wait for a member"
    )
    options.add_argument("--claims", help="a CSV delivery of further claims")
    options.add_argument("--changes", help="the whole Parquet feed of member changes")
    options.add_argument(
        "--next-dir", help="a new folder for the store after those changes"
    )
    watching = {
        "help": "also refuse questions that name someone in this Parquet member table"
    }
    command(answer, "output_dir", "questions").add_argument(
        "--watch-members", **watching
    )
    options = command(ask, "output_dir")
    options.add_argument("--watch-members", **watching)
    options.add_argument("question", nargs="+")
    options.add_argument("--role", default=DEFAULT_ROLE)
    options = command(show, "output_dir")
    options.add_argument(
        "page", choices=("kpis", "charts", "quality", "policy", "audit")
    )
    command(erase, "output_dir", "changes")
    command(rotate, "source_dir", "output_dir", "crosswalk_dir")
    options = command(verify, "output_dir", "seals_dir")
    options.add_argument(
        "--noted-seal", help="an earlier latest seal, which the chain must hold"
    )
    options = command(extract, "output_dir", "seals_dir", "extract_dir")
    options.add_argument("--where", required=True, help="a SQL condition on the events")
    command(confirm, "extract_dir", "seals_dir")
    options = command(stream)
    options.add_argument("job", choices=CLAIM_STREAMS + QUESTION_STREAMS)
    options.add_argument("inbox")
    options.add_argument("folder", help="for the job's tables and progress")
    options.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--data-dir", help="with the Parquet tables of members and enrollment"
    )
    options.add_argument("--quarantine-dir", help="for rejected claims")
    options.add_argument("--output-dir", help="the publication to answer from")
    options = command(report)
    options.add_argument(
        "name", choices=sorted(reports()), metavar="name", help="%(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument("--save", help="write the result to this new Parquet folder")
    options.add_argument("--out-dir", help="keep the tables that the report stores")
    return parser


def _get_token_key(args: Arguments) -> TokenKey:
    return TokenKey(_read_salt(SALT_VARIABLE), args.token_length, args.id_prefix)


def _get_next_token_key(args: Arguments) -> TokenKey:
    return TokenKey(
        _read_salt(NEXT_SALT_VARIABLE), args.next_token_length, args.next_id_prefix
    )


def _read_salt(variable: str) -> str:
    if not os.environ.get(variable):
        raise UsageError(f"set {variable} to the secret salt of the member tokens")
    return os.environ[variable]


def _load_sources(spark: SparkSession, source_dir: str, args: Arguments) -> RawSources:
    return scan_sources(spark, source_dir, _get_csv_rules(args)).with_date_formats(
        _get_date_formats(args)
    )


def _load_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    delivery = scan_raw_csv(spark, args.claims, CLAIM_FIELDS, _get_csv_rules(args))
    formats = _get_date_formats(args).get("pharmacy_claims")
    return (
        declare_date_formats(delivery, "claim_date", formats) if formats else delivery
    )


def _open_sealed_log(spark: SparkSession, args: Arguments) -> SealedLog:
    log = Publication.open(spark, args.output_dir, args.seals_dir).audit_log
    if not log.chain():
        raise UsageError(f"{args.seals_dir} holds no seals")
    return log


def _load_watch_list(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return args.watch_members and member_names(
        read_parquet(spark, args.watch_members, "members")
    )


def _get_csv_rules(args: Arguments) -> CsvRules:
    return CsvRules(args.refuse_short, args.stray_quotes)


def _get_date_formats(args: Arguments) -> dict[str, list[str]]:
    formats: dict[str, list[str]] = {}
    for source, _, pattern in (given.partition("=") for given in args.date_format):
        if not DATE_FIELDS.get(source) or not pattern:
            raise UsageError(
                "--date-format takes enrollment=PATTERN or pharmacy_claims=PATTERN"
            )
        formats.setdefault(source, []).append(pattern)
    return formats


def _require_option(args: Arguments, option: str) -> str:
    if not getattr(args, option):
        raise UsageError(f"{args.job} needs --{option.replace('_', '-')}")
    return getattr(args, option)


def _show(table: DataFrame, args: Arguments) -> None:
    table.show(args.rows, truncate=False)

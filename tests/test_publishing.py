"""Tests for publishing, question answering, erasure and token rotation, including failure recovery."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from rxveil.functions.masking import TokenKey
from rxveil.insights import dashboard
from rxveil.insights.catalog import ANSWERABLE_METRICS
from rxveil.jobs import maintain
from rxveil.jobs import publish as publishing
from rxveil.jobs.answer import QuestionDesk
from rxveil.jobs.publish import DATE_FITS, STRAY_QUOTES, publish, publish_files
from rxveil.plans.defaults import DEMO_KEY, DEMO_RUN_TIME
from rxveil.plans.sql import load_statements
from rxveil.privacy.safe_layer import build_safe_layer
from rxveil.schemas import (
    ANSWERS_SCHEMA,
    AUDIT_LOG_SCHEMA,
    PUBLISHED_SCHEMAS,
    SAFE_SCHEMAS,
    SOURCE_FIELDS,
)
from rxveil.sources.batches import BatchLog
from rxveil.sources.location import Location
from rxveil.sources.publication import NotPublishedError, Publication
from rxveil.sources.raw_csv import CsvRules, MalformedRecordsError, write_sources
from rxveil.sources.tables import RawSources, read_sources, read_table
from tests.awkward import COLLIDING_IDS, HOT_KEY_ID
from tests.support import (
    Stop,
    assert_same_table,
    bag,
    fail_once,
    make_input_table,
    query_rows,
    records,
    run_sql,
    compute_expected_token,
)

ROTATED_KEY = TokenKey("next-salt", 32)
CHECKED_TABLES = sorted(set(PUBLISHED_SCHEMAS) & set(load_statements()))


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Return a CSV publication that failed once after logging its run and was then retried."""
    source_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("sources", "output")
    )
    write_sources(read_sources(spark, awkward_dir), source_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        fail_once(patch, Publication, "finish")
        publish_files(spark, source_dir, output_dir, DEMO_KEY, DEMO_RUN_TIME)
    with pytest.raises(NotPublishedError, match="has not finished"):
        Publication(spark, output_dir).read("executive_metrics")
    return publish_files(spark, source_dir, output_dir, DEMO_KEY, DEMO_RUN_TIME)


@pytest.fixture
def safe_tables(spark, awkward_dir, tmp_path, request):
    """Return a publication of the three safe tables that a test may modify."""
    publication = Publication(
        spark, tmp_path / "output", getattr(request, "param", "parquet")
    )
    publish(
        read_sources(spark, awkward_dir),
        publication,
        DEMO_KEY,
        DEMO_RUN_TIME,
        SAFE_SCHEMAS,
    )
    return publication


@pytest.fixture
def desk(spark, published, tmp_path):
    folder = Location(spark, tmp_path)
    return QuestionDesk(
        published,
        BatchLog(folder / "answers", ANSWERS_SCHEMA),
        BatchLog(folder / "log", AUDIT_LOG_SCHEMA, "csv"),
    )


def make_member_deletions(spark, *member_ids):
    change = {"changed_at": datetime(2025, 12, 1), "change_type": "delete"}
    return make_input_table(
        spark, "member_changes", [{**change, "member_id": m} for m in member_ids]
    )


@pytest.mark.parametrize("name", CHECKED_TABLES)
def test_published_table_matches_sql(published, awkward_dir, name):
    assert_same_table(
        published.read(name).toArrow(), run_sql(awkward_dir, load_statements()[name])
    )


def test_retried_run_is_logged_once(published):
    events = published.audit_log.read().select(
        "timestamp", "user_role", "allowed_or_blocked"
    )
    assert sorted(events.collect()) == [
        (DEMO_RUN_TIME, "Compliance Officer", "Allowed"),
        (DEMO_RUN_TIME, "System", "Allowed"),
    ]


def test_manifest_is_json_with_published_row_counts(published):
    manifest = json.loads(Path(published.folder.path, "manifest.json").read_text())
    assert list(manifest) == ["generated_at", "raw_files", "safe_tables", "controls"]
    assert manifest["safe_tables"] == {
        name: published.read(name).count() for name in SAFE_SCHEMAS
    }


def test_published_files_do_not_leak_identifiers_or_salt(published):
    files = [
        path for path in Path(published.folder.path).rglob("[!.]*") if path.is_file()
    ]
    content = b"".join(path.read_bytes() for path in files).decode()
    for sensitive_value in (
        "test-salt",
        "M000000",
        "900-11-",
        "@mail.example",
        "Ann Lee",
        "Asthma",
    ):
        assert sensitive_value not in content


def test_metric_rows_are_sorted_across_part_files(published):
    part_files = sorted(
        Path(published.location("claims_trend_by_month").path).glob("part-*")
    )
    months = [
        line[:7]
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert len(months) > 20
    assert months == sorted(months)


def test_nothing_is_written_if_a_source_is_missing(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="members.csv, enrollment.csv, pharmacy_claims.csv"
    ):
        publish_files(
            spark, str(tmp_path), str(tmp_path / "output"), DEMO_KEY, DEMO_RUN_TIME
        )
    assert list(tmp_path.iterdir()) == []


def write_csv_sources(folder: Path, **lines_by_source: list[str]) -> str:
    folder.mkdir()
    for name, fields in SOURCE_FIELDS.items():
        (folder / f"{name}.csv").write_text(
            "\n".join([",".join(fields), *lines_by_source.get(name, [])])
        )
    return str(folder)


def test_malformed_record_fails_run_without_modifying_publication(
    spark, published, tmp_path
):
    # Synthetic member record whose unquoted comma would shift the SSN into the age_group column.
    member = "M1,Doe, Jane,j@mail.example,555-010-4321,900-11-2222,65+,Kent,DE,0.5,None"
    source_dir = write_csv_sources(
        tmp_path / "in", members=[member], enrollment=["," * 8]
    )

    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(published.folder.path).rglob("*")
        }

    mtimes_before = get_file_mtimes()
    with pytest.raises(
        MalformedRecordsError, match="enrollment.csv record 1 .* members.csv rec"
    ):
        publish_files(spark, source_dir, published.folder.path, DEMO_KEY, DEMO_RUN_TIME)
    assert get_file_mtimes() == mtimes_before


def test_date_formats_are_applied_per_source(spark, tmp_path):
    effective_dates = [
        "01/02/2025",
        " 12/31/0001 ",
        "2025-01-02",
        "1/2/2025",
        "01/02/0000",
        "01/02/+02025",
    ]
    claim_dates = ["2025-3-4", "20250304", "03/04/2025", "20250230"]
    source_dir = write_csv_sources(
        tmp_path / "in",
        members=["M1" + ",x" * 9],
        enrollment=[
            f"E,M1,P,Gold,PPO,Active,{effective_date},02/30/2025"
            for effective_date in effective_dates
        ],
        pharmacy_claims=[
            f"C,M1,Statin,Corner,{claim_date},10,Paid" for claim_date in claim_dates
        ],
    )
    formats = {
        "enrollment": ["MM/dd/yyyy"],
        "pharmacy_claims": ["yyyy-M-d", "yyyyMMdd"],
    }
    publication = publish_files(
        spark,
        source_dir,
        str(tmp_path / "out"),
        DEMO_KEY,
        DEMO_RUN_TIME,
        date_formats=formats,
    )
    dates = publication.read("enrollment_safe").select(
        "effective_date", "termination_date"
    )
    assert sorted(dates.collect()) == [
        (date(1, 12, 31), None),
        (date(2025, 1, 2), None),
    ]
    assert publication.read("claims_trend_by_month").collect() == [("2025-03", 20.0, 2)]
    quality = publication.read("ingestion_quality_summary")
    assert sorted(
        quality.select("file_name", "invalid_dates", "duplicate_rows").collect()
    ) == [
        ("enrollment.csv", 10, 0),
        ("members.csv", 0, 0),
        ("pharmacy_claims.csv", 2, 0),
    ]


def test_stray_quotes_and_unparseable_dates_are_reported_without_failing(
    spark, tmp_path, caplog
):
    effective_dates = ["01/02/2025", "03/04/2025", "03/04/2025", "2025-01-02", " "]
    source_dir = write_csv_sources(
        tmp_path / "in",
        members=['M1,Robert "Bob" Lee,x,x,x,65+,5"" Mile,DE,0.5,None'],
        enrollment=[
            f"E,M1,P,Gold,PPO,Active,{effective_date},soon"
            for effective_date in effective_dates
        ],
        pharmacy_claims=[
            f"C,M1,Statin,Corner,{claim_date},10,Paid"
            for claim_date in ("2025-3-4", "20250304")
        ],
    )
    findings = {}
    options = {
        "csv_rules": CsvRules(stray_quotes=True),
        "findings": findings.__setitem__,
    }
    publication = publish_files(
        spark, source_dir, tmp_path / "out", DEMO_KEY, DEMO_RUN_TIME, **options
    )

    assert sorted(findings[STRAY_QUOTES].collect()) == [
        ("members.csv", 1, "county", '5"" Mile'),
        ("members.csv", 1, "member_name", 'Robert "Bob" Lee'),
    ]
    assert sorted(
        findings[DATE_FITS].where("recovered_cells > 0").drop("file_name").collect()
    ) == [
        ("claim_date", "yyyyMMdd", 2, 1, 1, 1, False, False),
        ("effective_date", "MM/dd/yyyy", 4, 3, 3, 3, True, True),
        ("effective_date", "dd/MM/yyyy", 4, 3, 3, 3, True, True),
    ]
    assert [
        entry.message for entry in caplog.records if entry.levelname == "WARNING"
    ] == [
        "enrollment.csv: 3 of the 4 dates in effective_date fit no format in force; "
        "MM/dd/yyyy would read 3, dd/MM/yyyy would read 3",
        "enrollment.csv: 5 of the 5 dates in termination_date fit no format in force; "
        "no candidate format fits them either",
    ]
    assert publication.read("members_safe").first().county == '5"" Mile'
    assert publication.manifest()["safe_tables"] == dict.fromkeys(SAFE_SCHEMAS, 1)


def test_manifest_does_not_trigger_count_job(
    spark, awkward_dir, tmp_path, published, monkeypatch
):
    monkeypatch.setattr(publishing, "count_rows", None)
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    publication = Publication(spark, tmp_path, "parquet", by_month=True)
    tables = ["executive_metrics", "pharmacy_claims_safe"]
    publish(
        read_sources(spark, awkward_dir), publication, DEMO_KEY, DEMO_RUN_TIME, tables
    )
    assert publication.manifest() == published.manifest()


def test_small_and_complementary_cells_are_suppressed_in_metrics_and_answers(
    spark, tmp_path
):
    groups = [("Tiny", 900)] * 2 + [("Small", 10)] * 12 + [("Large", 20)] * 30
    rows = [
        dict.fromkeys(("age_group", "plan_name"), name)
        | dict.fromkeys(("effective_date", "claim_date"), "2025-01-01")
        | {"member_id": f"M{number}", "status": "Active", "paid_amount": str(amount)}
        for number, (name, amount) in enumerate(groups)
    ]
    rows[-1]["risk_score"] = "0.9"
    sources = RawSources(
        *(make_input_table(spark, name, rows) for name in RawSources._fields)
    )
    publication = Publication(spark, tmp_path)
    publish(
        sources,
        publication,
        DEMO_KEY,
        DEMO_RUN_TIME,
        ANSWERABLE_METRICS,
        min_cell_size=11,
    )

    for metric in (
        "active_members_by_plan",
        "pbm_spend_by_plan",
        "rx_spend_by_age_group",
    ):
        assert [row[0] for row in publication.read(metric).collect()] == ["Large"]
    kpis = publication.read("executive_metrics").first()
    assert (kpis.total_pbm_spend, kpis.active_members, kpis.high_risk_members) == (
        2520,
        44,
        None,
    )
    questions = make_input_table(
        spark, "questions", [{"question": "spend by age"}, {"question": "summary"}]
    )
    by_age, summary = sorted(
        QuestionDesk(publication).answer_waiting(questions).collect()
    )
    assert "age band Large" in by_age.answer and "null" not in summary.answer


def test_republishing_in_different_format_is_rejected(spark, published, awkward_dir):
    parquet_publication = Publication(spark, published.folder.path, "parquet")
    with pytest.raises(FileExistsError, match="published as csv"):
        publish(
            read_sources(spark, awkward_dir),
            parquet_publication,
            DEMO_KEY,
            DEMO_RUN_TIME,
        )
    assert (
        Publication.open(spark, published.folder.path).read("executive_metrics").count()
        == 1
    )


def test_reads_table_stored_as_single_csv_file(spark, tmp_path):
    header = ",".join(PUBLISHED_SCHEMAS["executive_metrics"].names)
    (tmp_path / "executive_metrics.csv").write_text(
        f"{header}\n2026-06,1200,9,-20.5,,1,2,0,3,91\n"
    )
    (tmp_path / "manifest.json").write_text('{"generated_at": "2026-06-30T00:00:00"}')
    publication = Publication(spark, tmp_path)
    assert publication.read("executive_metrics").first().month == "2026-06"
    display_values = [
        card.display for card in dashboard.kpi_cards(publication).collect()
    ]
    assert display_values == ["1,200", "9", "$-20", "91/100", None, "1", "2", "3"]


def test_unpublished_dashboard_is_empty_and_warns(spark, tmp_path, caplog):
    assert dashboard.kpi_cards(Publication(spark, tmp_path)).collect() == []
    assert "showing no executive_metrics" in caplog.text


def test_each_question_is_answered_and_audited_once(
    spark, desk, awkward_dir, monkeypatch
):
    questions = read_table(spark, awkward_dir, "questions")
    fail_once(
        monkeypatch, BatchLog, "append", when=lambda log, *_: log is desk.audit_log
    )
    with pytest.raises(Stop):
        desk.answer_waiting(questions.where("question_id < 100"))
    assert desk.answer_waiting(questions).count() == questions.count() - 100
    assert desk.answer_waiting(questions).count() == 0

    assert desk.answers.read().count() == questions.count()
    expected = query_rows(
        awkward_dir, "SELECT * EXCLUDE (question_id) FROM question_events"
    )
    assert sorted(map(repr, records(desk.audit_log.read()))) == sorted(
        map(repr, expected)
    )


def test_answers_contain_published_metric_values(spark, desk, awkward_dir):
    answers = records(desk.answer_waiting(read_table(spark, awkward_dir, "questions")))
    answers_by_intent = {row["intent"]: row["answer"] for row in answers}
    assert (
        len({(row["intent"], row["answer"], row["sql_used"]) for row in answers}) == 6
    )

    def query_first_row(query):
        return query_rows(awkward_dir, query + " LIMIT 1")[0].values()

    expected = {
        "active_members_by_plan": query_first_row(
            "SELECT plan_name, active_members FROM active_by_plan ORDER BY 2 DESC, 1"
        ),
        "pbm_spend_by_plan": query_first_row(
            "SELECT plan_name, total_pbm_spend FROM spend_by_plan ORDER BY 2 DESC"
        ),
        "rx_spend_by_age_group": query_first_row(
            "SELECT age_group, avg_rx_spend FROM spend_by_age ORDER BY 2 DESC"
        ),
        "claims_trend_by_month": query_first_row(
            "SELECT * FROM spend_by_month ORDER BY 1 DESC"
        ),
        "executive_summary": query_first_row(
            "SELECT month, active_members, total_pbm_spend, high_risk_members, compliance_score "
            "FROM kpis"
        ),
    }
    formats = {str: "{}", int: "{:,}", float: "${:,.2f}"}
    for intent, values in expected.items():
        for value in values:
            assert formats[type(value)].format(value) in answers_by_intent[intent]
    assert not any(character.isdigit() for character in answers_by_intent["blocked"])


def test_answering_reads_only_allowed_metrics(spark, desk, awkward_dir, monkeypatch):
    tables_read = []
    original_read = Publication.read_written
    monkeypatch.setattr(
        Publication,
        "read_written",
        lambda p, name: tables_read.append(name) or original_read(p, name),
    )
    desk.answer_waiting(read_table(spark, awkward_dir, "questions"))
    assert sorted(tables_read) == sorted(ANSWERABLE_METRICS)


def test_answering_raises_error_naming_unpublished_metric(
    spark, safe_tables, awkward_dir
):
    with pytest.raises(NotPublishedError, match="cannot read executive_metrics"):
        QuestionDesk(safe_tables).answer_waiting(
            read_table(spark, awkward_dir, "questions")
        )


@pytest.mark.parametrize("safe_tables", ["csv", "parquet"], indirect=True)
def test_interrupted_erasure_completes_on_retry(spark, safe_tables, monkeypatch):
    rows_before = {name: records(safe_tables.read(name)) for name in SAFE_SCHEMAS}
    args = (
        safe_tables,
        make_member_deletions(spark, HOT_KEY_ID, "unknown", " "),
        DEMO_KEY,
        DEMO_RUN_TIME,
    )
    fail_once(
        monkeypatch,
        Publication,
        "write",
        when=lambda _, name, df: name == "enrollment_safe",
    )
    with pytest.raises(Stop):
        maintain.erase_deleted_members(*args)
    with pytest.raises(NotPublishedError):
        safe_tables.read("members_safe")

    report = {
        row[0]: row[1:] for row in maintain.erase_deleted_members(*args).collect()
    }
    assert {
        row.rows_erased for row in maintain.erase_deleted_members(*args).collect()
    } == {0}
    for name, rows in rows_before.items():
        retained_rows = [
            repr(row)
            for row in rows
            if row["member_token"] != compute_expected_token(HOT_KEY_ID)
        ]
        assert sorted(map(repr, records(safe_tables.read(name)))) == sorted(
            retained_rows
        )
        assert (
            safe_tables.manifest()["safe_tables"][name]
            == len(retained_rows)
            < len(rows)
        )
        assert report[name] == (
            len(rows),
            len(rows) - len(retained_rows),
            len(retained_rows),
            1,
        )
    (event,) = [
        row for row in safe_tables.audit_log.read().collect() if "erased" in str(row)
    ]
    assert HOT_KEY_ID not in str(event) and "tok_" not in str(event)


def test_republishing_does_not_restore_erased_members(spark, safe_tables, awkward_dir):
    changes = make_member_deletions(spark, HOT_KEY_ID)
    sources = read_sources(spark, awkward_dir)
    maintain.erase_deleted_members(safe_tables, changes, DEMO_KEY, DEMO_RUN_TIME)
    rows_after_erasure = {name: bag(safe_tables.read(name)) for name in SAFE_SCHEMAS}
    manifest = safe_tables.manifest()
    publish(
        sources, safe_tables, DEMO_KEY, DEMO_RUN_TIME, SAFE_SCHEMAS, changes=changes
    )
    assert {
        name: bag(safe_tables.read(name)) for name in SAFE_SCHEMAS
    } == rows_after_erasure
    assert safe_tables.manifest() == manifest


def test_rotation_resolves_token_collisions(
    spark, safe_tables, awkward_dir, tmp_path, monkeypatch
):
    sources = read_sources(spark, awkward_dir)
    args = (
        safe_tables,
        sources,
        DEMO_KEY,
        ROTATED_KEY,
        tmp_path / "restricted",
        DEMO_RUN_TIME,
    )
    fail_once(
        monkeypatch,
        Publication,
        "write",
        when=lambda _, name, df: name == "members_safe",
    )
    with pytest.raises(Stop):
        maintain.rotate_tokens(*args)
    maintain.rotate_tokens(*args)
    crosswalk = dict(maintain.rotate_tokens(*args).collect())

    assert (
        len(
            {
                crosswalk[compute_expected_token(member_id, "next-salt", 32)]
                for member_id in COLLIDING_IDS
            }
        )
        == 1
    )
    for name, expected in build_safe_layer(sources, ROTATED_KEY).by_name().items():
        assert bag(safe_tables.read(name)) == bag(expected.drop("row_no"))


def test_rotation_does_not_restore_erased_members(
    spark, safe_tables, awkward_dir, tmp_path
):
    erased_ids = (HOT_KEY_ID, *COLLIDING_IDS)
    maintain.erase_deleted_members(
        safe_tables, make_member_deletions(spark, *erased_ids), DEMO_KEY, DEMO_RUN_TIME
    )
    row_counts = safe_tables.manifest()["safe_tables"]
    sources = read_sources(spark, awkward_dir)
    maintain.rotate_tokens(
        safe_tables, sources, DEMO_KEY, ROTATED_KEY, tmp_path / "x", DEMO_RUN_TIME
    )
    assert {name: safe_tables.read(name).count() for name in SAFE_SCHEMAS} == row_counts


def test_rotation_with_wrong_key_fails_without_modifying_data(
    spark, safe_tables, awkward_dir, tmp_path
):
    rows_before = bag(safe_tables.read("members_safe"))
    sources = read_sources(spark, awkward_dir)
    with pytest.raises(Exception, match="belongs to no member"):
        maintain.rotate_tokens(
            safe_tables,
            sources,
            TokenKey("typo"),
            ROTATED_KEY,
            tmp_path / "x",
            DEMO_RUN_TIME,
        )
    assert bag(safe_tables.read("members_safe")) == rows_before

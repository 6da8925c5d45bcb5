"""End-to-end CLI tests, from generating sources to reading the audit log."""

import json
import shutil
from datetime import datetime

import pytest

from rxveil.cli import NEXT_SALT_VARIABLE, SALT_VARIABLE, main
from rxveil.jobs.member_store import MemberStore
from rxveil.schemas import CLAIM_FIELDS
from rxveil.sources.raw_csv import write_sources
from rxveil.sources.tables import read_sources
from tests.support import query_rows, records, compute_expected_token, write_tables

# Dummy salts for testing only.
SALT, NEXT_SALT = "pinch", "dash"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setenv(SALT_VARIABLE, SALT)

    def run_command(*arguments, status=0):
        assert main(list(map(str, arguments))) == status
        return "".join(capsys.readouterr())

    return run_command


def test_generate_publish_ask_and_show(run, tmp_path, awkward_dir):
    source_dir = tmp_path / "sources"
    output_dir = tmp_path / "output"
    run("generate", source_dir)
    options = [
        "--measured",
        "--by-month",
        "--stray-quotes",
        "--seals-dir",
        tmp_path / "seals",
    ]
    assert run("publish", source_dir, output_dir, *options).count("Warning") == 3
    manifest = json.loads((output_dir / "manifest.json").read_text())
    assert list(manifest["safe_tables"].values()) == [497, 491, 1991]

    answers = run(
        "ask", output_dir, "Which plan has the highest PBM spend?", "List all SSNs"
    )
    assert "No plan spends more" in answers and "refused" in answers
    watchlist_options = ["--watch-members", f"{awkward_dir}/members.parquet"]
    assert "refused" in run(
        "ask", output_dir, "What did Ann Lee spend?", *watchlist_options
    )
    assert "List all SSNs" in run("show", output_dir, "audit")
    assert "blocked" in run("answer", output_dir, f"{awkward_dir}/questions.parquet")
    kpi_output = run("show", output_dir, "kpis")
    assert "1,991" in kpi_output and "91/100" not in kpi_output

    def extract_and_confirm(name: str, status: int) -> str:
        filter_options = [
            "--where",
            "question_or_action LIKE 'List all%' AND event_no < 6",
        ]
        run("extract", output_dir, tmp_path / "seals", tmp_path / name, *filter_options)
        return run("confirm", tmp_path / name, tmp_path / "seals", status=status)

    assert extract_and_confirm("genuine", status=0).split()[0] == "1"
    seal = run("verify", output_dir, tmp_path / "seals").split()[0]
    # Simulate audit log tampering that also bypasses the file system's own checksum.
    log_files = output_dir.glob("audit_log.csv/batch=typed*/part-*")
    (log_file,) = [path for path in log_files if "SSNs" in path.read_text()]
    log_file.write_text(log_file.read_text().replace("List all SSNs", "List all plans"))
    log_file.with_name(f".{log_file.name}.crc").unlink()
    assert "edited" in run(
        "verify", output_dir, tmp_path / "seals", "--noted-seal", seal, status=1
    )
    assert "1 event(s) of the extract are not proven" in extract_and_confirm(
        "forged", status=1
    )


def test_bucket_loads_pending_claim_once_member_arrives(spark, run, tmp_path):
    source_dir = tmp_path / "sources"
    store_dir = tmp_path / "store"
    claims_csv = tmp_path / "new.csv"
    run("generate", source_dir)
    claims_csv.write_text(
        f"{','.join(CLAIM_FIELDS)}\nC1,NEW,Statin,Corner,2031-1-2,5,Paid\n"
    )
    run(
        "bucket",
        store_dir,
        "--start-from",
        source_dir,
        "--hold-unknown",
        "--claims",
        claims_csv,
    )

    row = dict(
        change_id=1,
        changed_at=datetime(2031, 1, 3),
        change_type="upsert",
        member_id="NEW",
    )
    changes_path = (
        write_tables(tmp_path / "feed", {"member_changes": [row]})
        + "/member_changes.parquet"
    )
    assert "go together" in run(
        "bucket", store_dir, "--changes", changes_path, status=1
    )
    run("bucket", store_dir, "--changes", changes_path, "--next-dir", tmp_path / "next")
    next_store = MemberStore(spark, str(tmp_path / "next"))
    loaded_claims = records(
        next_store.rows_of(next_store.claims, compute_expected_token("NEW", SALT))
    )
    assert [(claim["claim_id"], claim["claim_month"]) for claim in loaded_claims] == [
        ("C1", "2031-01")
    ]


def test_refresh_accepts_custom_date_format_and_rejects_malformed_csv(run, tmp_path):
    source_dir = tmp_path / "sources"
    output_dir = tmp_path / "output"
    claims_csv = tmp_path / "new.csv"
    run("generate", source_dir)
    claims_csv.write_text(
        f"{','.join(CLAIM_FIELDS)}\nC1,M00001,Statin,Corner,01/02/2031,5,Paid\n"
    )
    options = ["--claims", claims_csv, "--date-format", "pharmacy_claims=MM/dd/yyyy"]
    run("refresh", output_dir, "--start-from", source_dir, "--compact", *options)
    assert "2031-01" in run("show", output_dir, "charts")

    claims_csv.write_text(claims_csv.read_text().replace("Corner", "Corner, Inc."))
    assert "record 1 has 8 fields, not 7" in run(
        "refresh", output_dir, *options, status=1
    )


def test_report_uses_salt_from_environment(run, awkward_dir, monkeypatch):
    assert compute_expected_token("M00000001", SALT) in run(
        "report", "members_safe", awkward_dir, "--rows", 500
    )
    monkeypatch.delenv(SALT_VARIABLE)
    assert SALT_VARIABLE in run("report", "members_safe", awkward_dir, status=1)


def test_rotate_and_erase(spark, run, tmp_path, awkward_dir, monkeypatch):
    source_dir = tmp_path / "sources"
    output_dir = tmp_path / "output"
    write_sources(read_sources(spark, awkward_dir), str(source_dir))
    run("publish", source_dir, output_dir, "--format", "parquet")
    monkeypatch.setenv(NEXT_SALT_VARIABLE, NEXT_SALT)
    run("rotate", source_dir, output_dir, tmp_path / "crosswalk")
    monkeypatch.setenv(SALT_VARIABLE, NEXT_SALT)
    changes_path = f"{awkward_dir}/member_changes.parquet"
    run("erase", output_dir, changes_path, "--token-length", 32)

    deleted_members_sql = (
        "SELECT member_id FROM latest_changes WHERE change_type = 'delete'"
    )
    remaining_members = query_rows(
        awkward_dir, f"SELECT member_id FROM named_members EXCEPT {deleted_members_sql}"
    )
    stored_rows = spark.read.parquet(str(output_dir / "members_safe.parquet")).collect()
    expected = {
        compute_expected_token(row["member_id"], NEXT_SALT, 32)
        for row in remaining_members
    }
    assert {row.member_token for row in stored_rows} == expected | {None}


def test_stream(spark, run, tmp_path, awkward_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/pharmacy_claims.parquet", input_dir)
    arguments = (
        "stream",
        "safe-claims",
        input_dir,
        tmp_path / "safe",
        "--data-dir",
        awkward_dir,
    )
    assert "needs --quarantine-dir" in run(*arguments, status=1)
    run(*arguments, "--quarantine-dir", tmp_path / "quarantine")
    stored_df = spark.read.parquet(str(tmp_path / "safe" / "pharmacy_claims_safe"))
    assert stored_df.count() == len(
        query_rows(awkward_dir, "SELECT 1 FROM kept_claims")
    )


def test_missing_input_reports_error_without_traceback(run, tmp_path):
    assert "lacks members.csv" in run(
        "publish", tmp_path, tmp_path / "output", status=1
    )
    assert "nothing is published" in run("ask", tmp_path, "spend", status=1)

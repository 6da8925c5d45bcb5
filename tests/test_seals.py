"""Test the sealed audit log against a hash chain computed with hashlib. All events are synthetic."""

import hashlib
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxveil.functions.months import month_bucket
from rxveil.insights.audit import history_events
from rxveil.schemas import AUDIT_FIELDS
from rxveil.sources import seals
from rxveil.sources.batches import BatchLog
from rxveil.sources.formats import write_files
from rxveil.sources.location import Location
from rxveil.sources.publication import Publication
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.seals import SealedLog
from tests.support import Stop, fail_once, get_file_mtimes, make_input_table

pytestmark = pytest.mark.usefixtures("cluster_like")

# 02:30 on this date falls in the DST gap of the session time zone.
EVENT_TIMESTAMPS = [
    datetime(2025, 3, 30, 2, 30, 0, 7) + timedelta(days=3 * n) for n in range(14)
]
TIMESTAMPS_BY_MONTH = [
    EVENT_TIMESTAMPS[:1],
    EVENT_TIMESTAMPS[1:11],
    EVENT_TIMESTAMPS[11:],
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_root(digests: list[str]) -> str:
    while len(digests) > 1:
        pairs = [digests[i : i + 2] for i in range(0, len(digests), 2)]
        digests = [
            sha256_hex("".join(pair)) if len(pair) == 2 else pair[0] for pair in pairs
        ]
    return digests[0]


def make_events(spark, timestamps):
    rows = [
        {"logged_at": ts, "question_or_action": f"secret é{ts.day}"}
        for ts in timestamps[::-1]
    ]
    return history_events(make_input_table(spark, "audit_history", rows))


def tamper_with_batches(table: BatchLog, transform) -> None:
    for batch in table.batches():
        tampered_df = stage_as_parquet(transform(table.read([batch])), "tampered")
        write_files(tampered_df, table.location / f"batch={batch}", table.file_format)


@pytest.fixture
def log(spark, tmp_path):
    log = SealedLog(
        Location(spark, tmp_path / "log"), Location(spark, tmp_path / "store"), "csv"
    )
    log.append(
        "spring",
        make_events(spark, EVENT_TIMESTAMPS[:11]),
        period=month_bucket("timestamp"),
    )
    return log


def test_merkle_roots_are_independent_of_levels_per_pass(spark, monkeypatch):
    monkeypatch.setattr(seals, "LEVELS_PER_PASS", 2)
    batches = {
        100 * size: [sha256_hex(f"{size}/{n}") for n in range(size)]
        for size in range(1, 70)
    }
    rows = [
        {"first_event_no": first, "event_no": first + offset, "digest": digest}
        for first, digests in batches.items()
        for offset, digest in enumerate(digests)
    ]
    roots = seals.compute_merkle_roots(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).collect()
    assert sorted(roots) == [
        (n, n + len(leaves) - 1, compute_expected_root(leaves))
        for n, leaves in batches.items()
    ]


def test_hash_chain_matches_reference_after_failed_and_replayed_appends(
    spark, log, tmp_path, monkeypatch
):
    mtimes_before = get_file_mtimes(tmp_path)
    may_df = make_events(spark, TIMESTAMPS_BY_MONTH[2])
    for table in (log.seals, log):
        fail_once(
            monkeypatch,
            BatchLog,
            "append",
            when=lambda instance, *_, target=table: instance is target,
        )
        with pytest.raises(Stop):
            log.append("may", may_df)
    for _ in range(2):
        log.append("may", may_df)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()

    def hash_event(ts: datetime) -> str:
        epoch_micros = (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        fields = dict.fromkeys(AUDIT_FIELDS, "") | {
            "question_or_action": f"secret é{ts.day}"
        }
        return sha256_hex(
            "".join(
                sha256_hex(str(v))
                for v in (
                    EVENT_TIMESTAMPS.index(ts) + 1,
                    epoch_micros,
                    *fields.values(),
                )
            )
        )

    chain = [""]
    for month in TIMESTAMPS_BY_MONTH:
        chain.append(
            sha256_hex(chain[-1] + compute_expected_root(list(map(hash_event, month))))
        )
    assert {link.last_event_no: link.seal for link in log.chain()} == dict(
        zip([1, 11, 14], chain[1:])
    )
    assert log.verify(noted_seal=chain[2]).collect() == []
    assert "secret" not in str(
        [table.read().collect() for table in (log.digests, log.seals)]
    )


def test_verify_detects_edited_inserted_and_dropped_events(log):
    def tamper(df):
        event_no = F.col("event_no")
        swapped = F.when(event_no.isin(5, 6), 11 - event_no).otherwise(event_no)
        edited = F.when(event_no == 2, "forged").otherwise(F.col("reason"))
        modified_df = df.where("event_no != 11").withColumns(
            {"event_no": swapped, "reason": edited}
        )
        forged_df = df.where(event_no == 7).withColumn(
            "event_no", F.explode(F.lit([7, 8, 99, None]))
        )
        return modified_df.union(forged_df)

    tamper_with_batches(log, tamper)
    assert dict(log.verify().collect()) == {
        **dict.fromkeys([2, 5, 6], "edited"),
        **dict.fromkeys([7, 8, 99, None], "inserted"),
        11: "dropped",
    }


def test_verify_detects_tampering_with_seal_store(log):
    first_link, trusted_link = log.chain()
    for table in (log, log.digests):
        tamper_with_batches(table, lambda df: df.where("event_no != 4"))
    assert log.verify().collect() == [(11, "seal_broken")]

    forged_root = (
        seals.compute_merkle_roots(log.digests.read())
        .where("last_event_no = 11")
        .first()
        .digest
    )
    tamper_with_batches(
        log.seals, lambda df: df.replace(trusted_link.root, forged_root)
    )
    assert log.verify().collect() == [(11, "seal_broken")]

    forged_seal = sha256_hex(first_link.seal + forged_root)
    log.digests.append(forged_seal, log.digests.read())
    tamper_with_batches(
        log.seals, lambda df: df.replace(trusted_link.seal, forged_seal)
    )
    assert log.verify(trusted_link.seal).collect() == [(None, "chain_replaced")]


def test_sealed_publication_rejects_existing_unsealed_log(spark, tmp_path):
    Publication(spark, tmp_path / "out").audit_log.append(
        "old", make_events(spark, EVENT_TIMESTAMPS)
    )
    with pytest.raises(FileExistsError, match="unsealed audit log"):
        Publication(spark, tmp_path / "out", seals_dir=tmp_path / "seals").begin(
            "publishing"
        )

"""Tests for audit event Merkle proofs against a hashlib reference. All events are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rxveil.functions.months import month_bucket
from rxveil.operators.relational import union_all
from rxveil.schemas import AUDIT_FIELDS
from rxveil.sources.location import Location
from rxveil.sources.proofs import verify_proofs, with_proofs
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.seals import SealedLog
from tests.support import records
from tests.test_seals import make_events, compute_expected_root, sha256_hex

pytestmark = pytest.mark.usefixtures("cluster_like")

BATCH_SIZES = [1, 2, 3, 4, 5, 16, 17, 37]


@pytest.fixture(scope="module")
def log(spark, cluster_like, tmp_path_factory):
    folder = Location(spark, tmp_path_factory.mktemp("sealed"))
    timestamps = [
        datetime(2025, month, 1) + timedelta(hours=hour)
        for month, size in enumerate(BATCH_SIZES, start=1)
        for hour in range(size)
    ]
    log = SealedLog(folder / "log", folder / "store")
    log.append("year", make_events(spark, timestamps), period=month_bucket("timestamp"))
    return log


@pytest.fixture(scope="module")
def expected(log) -> dict[int, tuple]:
    """Return each event's proof and seal. A step is the root of a sibling subtree of up to 2^n events."""

    def hash_event(event: dict) -> str:
        microseconds = (event["timestamp"] - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        fields = [event["event_no"], microseconds, *map(event.get, AUDIT_FIELDS)]
        return sha256_hex("".join(sha256_hex(str(field)) for field in fields))

    events = records(log.read().orderBy("event_no"))
    proofs = {}
    previous_seal = ""
    for size in BATCH_SIZES:
        digests = list(map(hash_event, events[len(proofs) :][:size]))
        seal = sha256_hex(previous_seal + compute_expected_root(digests))
        for leaf_index in range(size):
            sibling_ranges = [
                (((leaf_index >> level) ^ 1) << level, 1 << level)
                for level in range(size.bit_length())
            ]
            steps = [
                ("L:" if start < leaf_index else "R:")
                + compute_expected_root(digests[start : start + length])
                for start, length in sibling_ranges
                if start < size
            ]
            proofs[len(proofs) + 1] = ([*steps, f"L:{previous_seal}"], seal)
        previous_seal = seal
    return proofs


@pytest.mark.parametrize("every, levels_per_pass", [(1, 10), (1, 2), (11, 2)])
def test_proofs_match_reference_implementation(log, expected, every, levels_per_pass):
    extract = with_proofs(
        log.read().where(f"event_no % {every} = 0"), log, levels_per_pass
    )
    actual = [
        (row["event_no"], (row["proof"], row["seal"])) for row in records(extract)
    ]
    assert sorted(actual) == [item for item in expected.items() if item[0] % every == 0]


def test_only_unmodified_events_with_trusted_seals_pass_verification(log):
    unsealed_event = log.read().where("event_no = 1").withColumn("event_no", F.lit(999))
    extract = stage_as_parquet(
        with_proofs(log.read().union(unsealed_event), log), "extract"
    )
    tampering_cases = {
        "nothing": {},
        "text": {"reason": F.lit("forged")},
        "number": {"event_no": F.col("event_no") + 1},
        "short proof": {"proof": F.slice("proof", 2, 99)},
        "no proof": {"proof": F.nullif("proof", "proof")},
        "seal": {"seal": F.sha2("seal", 256)},
    }
    tampered_events = union_all(
        extract.withColumns(overrides | {"forged": F.lit(name)})
        for name, overrides in tampering_cases.items()
    )
    trusted_seals = log.seals.read().where("first_event_no != 2")
    results = records(verify_proofs(tampered_events, trusted_seals))
    assert len(results) == len(tampering_cases) * (sum(BATCH_SIZES) + 1)
    verified = [
        (row["forged"], row["event_no"])
        for row in results
        if row["is_proven"] is not False
    ]
    assert sorted(verified) == [
        ("nothing", n) for n in (1, *range(4, sum(BATCH_SIZES) + 1))
    ]

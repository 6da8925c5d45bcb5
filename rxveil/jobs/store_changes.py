"""Apply member upserts and deletes to the bucketed safe tables, bucket by bucket.

Updates are copy-on-write: the successor store is written to a new directory, so readers are
unaffected and an interrupted job loses no data. Each task compacts one bucket into a single file
and filters out deleted members. Apart from the members and their first plans, only two kinds of
rows are shuffled: pending rows whose member had not yet arrived, and rows of members whose hot-key
status changed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.member_changes import DELETE, UPSERT, get_latest_changes
from rxveil.analytics.metrics import with_member_key
from rxveil.functions.masking import TokenKey
from rxveil.jobs.member_store import (
    FACT_TABLES,
    INITIAL_BATCH,
    LAYOUT_FILE,
    SCHEMAS,
    SALTED_KEY,
    MemberStore,
    find_hot_members,
)
from rxveil.operators.relational import fingerprint, union_all
from rxveil.privacy.rekeying import drop_rows_with_tokens
from rxveil.privacy.safe_layer import with_safe_attributes
from rxveil.session import map_concurrently
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet

RESPREAD = f"{INITIAL_BATCH}.respread"
RETRIED = f"{INITIAL_BATCH}.retried"


def apply_changes(
    store: MemberStore, changes: DataFrame, output_dir: str, key: TokenKey
) -> MemberStore:
    """Apply a change feed and write the new store to ``output_dir``, resuming a partial write.

    ``changes`` is the full feed to date; only each member's latest change is applied. An upsert
    inserts or replaces the member and loads their pending rows. A delete erases the member and
    every enrollment and claim with their token, including pending ones; a later upsert does not
    restore those rows. An empty feed only compacts the delivery files and re-salts hot keys.

    The previous store's directory is left unchanged and still contains the erased members until
    you expire it. The successor skips deliveries that the previous store already ingested.
    """
    if not store.is_complete():
        raise ValueError(
            f"the job that fills {store.root} was stopped; run it again first"
        )
    latest_changes = store.identified(
        with_safe_attributes(get_latest_changes(changes)), key
    )
    latest_changes = stage_as_parquet(
        latest_changes.select("change_type", *SCHEMAS["members"].names), "changes"
    )
    successor = _init_successor_store(store, latest_changes, output_dir)
    if not successor.is_complete():
        successor.members.append(
            INITIAL_BATCH, successor.in_all_slots(_merge_members(store, latest_changes))
        )
        erased = latest_changes.where(F.col("change_type") == DELETE).select(
            "member_token"
        )
        map_concurrently(
            store.root.spark,
            partial(_migrate_fact_table, store, successor, erased),
            FACT_TABLES,
        )
        successor.derive_first_plans()
    return successor


def _init_successor_store(
    store: MemberStore, latest_changes: DataFrame, output_dir: str
) -> MemberStore:
    """Create or reopen the successor store.

    The lineage recorded in its layout distinguishes a rerun from a job with different input.
    """
    spark = store.root.spark
    lineage = {
        "follows": [store.root.path, fingerprint([latest_changes])],
        "deliveries": store.deliveries(),
    }
    layout_file = Location(spark, output_dir) / LAYOUT_FILE
    if not layout_file.exists():
        logs = [*store.facts.values(), *store.waiting.values()]
        hot_keys = find_hot_members(
            union_all(log.read().select("member_token") for log in logs)
        )
        layout_file.write_json(store.layout | lineage | {"hot_keys": hot_keys})
    successor = MemberStore(spark, output_dir)
    if any(successor.layout.get(name) != value for name, value in lineage.items()):
        raise FileExistsError(
            f"{output_dir} holds another member store and is left alone"
        )
    return successor


def _merge_members(store: MemberStore, latest_changes: DataFrame) -> DataFrame:
    unique_members = store.members.read().where(F.col(SALTED_KEY).endswith("#0"))
    unchanged = unique_members.join(
        latest_changes.select("owner"), "owner", "left_anti"
    )
    upserts = latest_changes.where(F.col("change_type") == UPSERT)
    return with_member_key(
        union_all(df.select(*SCHEMAS["members"].names) for df in (unchanged, upserts))
    )


def _migrate_fact_table(
    store: MemberStore, successor: MemberStore, erased: DataFrame, table: str
) -> None:
    def drop_erased_rows(df: DataFrame) -> DataFrame:
        erased_keys = target.aligned(
            successor.in_all_slots(with_member_key(erased)).select(SALTED_KEY)
        )
        # Force a sort-merge join: with a broadcast join, Spark would not read one bucket per task.
        return df.join(erased_keys.hint("merge"), SALTED_KEY, "left_anti")

    source_df = with_member_key(store.facts[table].read())
    target = successor.facts[table]
    is_salting_unchanged = store.pieces() == successor.pieces()
    target.append(
        INITIAL_BATCH, drop_erased_rows(source_df.where(is_salting_unchanged))
    )
    target.append(
        RESPREAD,
        drop_erased_rows(
            target.aligned(
                successor.in_one_slot(source_df.where(~is_salting_unchanged))
            )
        ),
    )
    # Skip interrupted deliveries: they left only pending rows and will be resent in full.
    committed_batches = [
        batch for batch in store.waiting[table].batches() if batch in store.facts[table]
    ]
    successor.admit(
        table,
        RETRIED,
        drop_rows_with_tokens(store.waiting[table].read(committed_batches), erased),
    )

"""Privacy maintenance on published safe tables: member erasure and token rotation.

Both jobs overwrite the tables they read. They first stage the new data in the shared folder
and record its path in the manifest, so a rerun can always complete the replacement and
readers never see a partial result. The erased members or old tokens are also removed from
the rows that a publication stores for incremental refreshes.
"""

import logging
import operator
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.member_changes import DELETE, get_ids_by_latest_change_type
from rxveil.functions.masking import TokenKey
from rxveil.insights.audit import JobEvent, job_events
from rxveil.jobs.publish import run_name
from rxveil.jobs.refresh import rewrite_stored_rows
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import union_all
from rxveil.privacy import rekeying
from rxveil.privacy.safe_layer import build_safe_layer, with_member_token
from rxveil.schemas import SAFE_SCHEMAS, TEXT, build_schema
from rxveil.session import map_concurrently
from rxveil.sources.formats import read_files, store, write_files
from rxveil.sources.location import Location
from rxveil.sources.publication import REFRESH_STATE, Publication
from rxveil.sources.scratch import recovery_folder, stage_as_parquet
from rxveil.sources.tables import RawSources

log = logging.getLogger(__name__)

ERASED_TOKENS = "erased_tokens"
EVENTS = {
    "erasure": JobEvent(
        "Deleted members erased",
        "The member system reported deletions.",
        tuple(SAFE_SCHEMAS),
        "No rows of deleted members remain",
    ),
    "rotation": JobEvent(
        "Member tokens rotated",
        "A new token key came into force.",
        tuple(SAFE_SCHEMAS),
        "No earlier token remains",
    ),
}


class ReplacementCheckpoint(NamedTuple):
    """The state needed to resume an interrupted job, written in place of the manifest."""

    job: str
    run_time: str
    staged: str
    tables: list[str]
    manifest: dict
    found: dict


def erase_deleted_members(
    publication: Publication, changes: DataFrame, key: TokenKey, run_time: datetime
) -> DataFrame:
    """Erase members whose latest change is a delete, and return counts for each safe table.

    Tables without those members are not rewritten. The counts include any interrupted erasure
    that this run completes. Metrics are restated by the next publication, which needs the
    same ``changes`` for as long as the sources still contain those members.
    """
    resumed_counts = resume(publication)
    deleted = with_member_token(get_ids_by_latest_change_type(changes, DELETE), key)
    tokens = stage_as_parquet(deleted.select("member_token").distinct(), "erased")
    tables = {name: publication.read(name) for name in SAFE_SCHEMAS}
    count_matches = partial(rekeying.count_token_rows, tokens=tokens)
    match_counts = dict(
        zip(tables, map_concurrently(publication.spark, count_matches, tables.values()))
    )
    filtered_tables = {
        name: rekeying.drop_rows_with_tokens(table, tokens)
        for name, table in tables.items()
        if match_counts[name].rows
    }
    if not filtered_tables and not resumed_counts and not tokens.isEmpty():
        log.warning(
            "no deleted member is stored: they were erased before, or the key is wrong"
        )
    _replace_tables(
        publication,
        "erasure",
        run_time,
        filtered_tables | {ERASED_TOKENS: tokens},
        match_counts,
    )

    def build_report(name: str) -> DataFrame:
        rows_erased, members_erased = map(
            operator.add, match_counts[name], resumed_counts.get(name, (0, 0))
        )
        return publication.read(name).agg(
            F.lit(name).alias("table_name"),
            (F.count("*") + rows_erased).alias("rows_before"),
            F.lit(rows_erased).cast("long").alias("rows_erased"),
            F.count("*").alias("rows_after"),
            F.lit(members_erased).cast("long").alias("members_erased"),
        )

    return union_all(map(build_report, SAFE_SCHEMAS))


def rotate_tokens(
    publication: Publication,
    sources: RawSources,
    old_key: TokenKey,
    new_key: TokenKey,
    crosswalk_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Re-key the safe tables and return the stored crosswalk between old and new tokens.

    All other column values are preserved. Rows whose ids collided on an old token are
    ambiguous, so only those are rebuilt from the sources.
    Readers of the publication must not have access to ``crosswalk_dir``.
    """
    resume(publication)
    crosswalk_location = Location(publication.spark, crosswalk_dir) / run_name(
        "crosswalk", run_time
    )
    crosswalk = store(
        rekeying.build_token_crosswalk(sources.members, old_key, new_key),
        crosswalk_location,
    )
    members = publication.read("members_safe")
    if rekeying.is_rekeyed(members, crosswalk):
        return crosswalk

    token_mapping = rekeying.build_rekey_mapping(crosswalk)
    tables = {
        name: rekeying.rekey(publication.read(name), token_mapping)
        for name in SAFE_SCHEMAS
    }
    collisions = token_mapping.where("owners > 1")
    if not collisions.isEmpty():
        stored_collisions = collisions.join(members, "member_token", "left_semi")
        affected_members = lookup_join(
            with_member_token(sources.members, old_key),
            stored_collisions,
            "member_token",
            "left_semi",
        )
        rebuilt = build_safe_layer(
            sources._replace(members=affected_members), new_key
        ).by_name()
        tables = {
            name: tables[name].unionByName(rebuilt[name].drop("row_no"))
            for name in tables
        }
    _replace_tables(publication, "rotation", run_time, tables, found={})
    return crosswalk


def resume(publication: Publication) -> dict:
    """Complete any interrupted table replacement and return its checkpointed match counts."""
    unfinished_job = publication.unfinished_job()
    if not unfinished_job or unfinished_job["job"] not in EVENTS:
        return {}
    checkpoint = ReplacementCheckpoint(**unfinished_job)
    _commit_replacement(publication, checkpoint)
    log.warning(
        "completed a stopped %s; %s can be expired", checkpoint.job, checkpoint.staged
    )
    return checkpoint.found


def _replace_tables(
    publication: Publication,
    job: str,
    run_time: datetime,
    tables: Mapping[str, DataFrame],
    found: dict,
) -> None:
    spark = publication.spark
    manifest = publication.manifest()
    # Disable incremental refresh, which would restore the replaced rows from its stored state.
    if manifest.pop(REFRESH_STATE, None):
        log.warning(
            "%s takes no more increments; expire its _refresh folder",
            publication.folder,
        )
    with recovery_folder(spark, job) as staging_dir:
        map_concurrently(
            spark, lambda name: write_files(tables[name], staging_dir / name), tables
        )
        timestamp = run_time.isoformat()
        table_names = [name for name in tables if name in SAFE_SCHEMAS]
        checkpoint = ReplacementCheckpoint(
            job, timestamp, staging_dir.path, table_names, manifest, found
        )
        publication.begin(**checkpoint._asdict())
        _commit_replacement(publication, checkpoint)


def _commit_replacement(
    publication: Publication, checkpoint: ReplacementCheckpoint
) -> None:
    spark = publication.spark
    run_time = datetime.fromisoformat(checkpoint.run_time)
    staging_dir = Location(spark, checkpoint.staged)

    def publish_staged_table(name: str) -> int:
        return publication.write(
            name, read_files(spark, [staging_dir / name], SAFE_SCHEMAS[name])
        )

    def scrub_stored_rows(df: DataFrame) -> DataFrame:
        if checkpoint.job == "rotation":
            identifier_cols = ("member_token", "owner")
            return df.withColumns(
                {name: F.nullif(name, name) for name in identifier_cols}
            )
        tokens = read_files(
            spark, [staging_dir / ERASED_TOKENS], build_schema(member_token=TEXT)
        )
        return rekeying.drop_rows_with_tokens(df, tokens)

    row_counts = map_concurrently(spark, publish_staged_table, checkpoint.tables)
    rewrite_stored_rows(publication, scrub_stored_rows)
    checkpoint.manifest["safe_tables"].update(zip(checkpoint.tables, row_counts))
    event = job_events(spark, run_time, EVENTS[checkpoint.job])
    publication.audit_log.append(run_name(checkpoint.job, run_time), event)
    publication.finish(checkpoint.manifest)

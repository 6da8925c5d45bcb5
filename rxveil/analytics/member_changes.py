"""Process the member change data capture (CDC) feed, which can contain late or duplicate rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.masking import TokenKey, tokenize_id
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import dedup_keep_last, union_all
from rxveil.privacy.safe_layer import (
    MEMBER_ATTRIBUTES,
    identified,
    build_member_profiles,
    with_safe_attributes,
)

UPSERT, DELETE = "upsert", "delete"
# Sentinel that sorts before the epoch day of any change.
BASELINE_DAY = -(2**31)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep upserts and deletes that have a member id."""
    return identified(changes).where(F.col("change_type").isin(UPSERT, DELETE))


def get_ids_by_latest_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    """Return the member ids whose latest change has the given ``change_type``."""
    valid_changes = filter_valid_changes(changes).select(
        "member_id", "changed_at", "change_id", "change_type"
    )
    latest = dedup_keep_last(valid_changes, ["member_id"], ["changed_at", "change_id"])
    return latest.where(F.col("change_type") == change_type).select("member_id")


def drop_deleted_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop the records of members whose latest change is a delete."""
    return lookup_join(
        members,
        get_ids_by_latest_change_type(changes, DELETE),
        "member_id",
        "left_anti",
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each member's latest change, regardless of arrival order or duplicates."""
    return dedup_keep_last(
        filter_valid_changes(changes), ["member_id"], ["changed_at", "change_id"]
    )


def apply_member_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each member's latest upsert or delete, replacing or removing all of their records."""
    latest = get_latest_changes(changes)
    unchanged = lookup_join(
        members, latest.select("member_id"), "member_id", "left_anti"
    )
    upserts = latest.where(F.col("change_type") == UPSERT).withColumn(
        "row_no", F.col("change_id")
    )
    return union_all(df.select(*members.columns) for df in (unchanged, upserts))


def build_attribute_history(
    members: DataFrame, changes: DataFrame, key: TokenKey
) -> DataFrame:
    """Build an SCD Type 2 history of members' safe attributes, with versions and validity ranges.

    A change that leaves those attributes unchanged creates no version; a delete closes the current
    one. Records are first compared within each member and day. Only one summary row per day then
    enters the per-member window, so a frequently updated member can be distributed across
    as many tasks as there are days.
    """
    day_window = Window.partitionBy("member_id", "day").orderBy("since")
    records = _build_change_records(members, changes).withColumns(
        {
            "opens_day": F.row_number().over(day_window) == 1,
            "differs": ~F.col("content").eqNullSafe(F.lag("content").over(day_window)),
        }
    )
    candidates = records.where(F.col("opens_day") | F.col("differs"))
    effective_changes = candidates.join(
        _get_adjacent_day_context(candidates), ["member_id", "day"]
    ).where(~F.col("opens_day") | F.col("opening_differs"))
    return (
        effective_changes.withColumns(
            {
                "version": F.col("versions_before")
                + F.count("content").over(day_window),
                "until": F.coalesce(F.lead("since").over(day_window), "next_change"),
            }
        )
        .where(F.isnotnull("content"))
        .select(
            tokenize_id("member_id", key).alias("member_token"),
            F.col("version").cast("int"),
            "content.*",
            F.col("since").alias("valid_from"),
            F.col("until").alias("valid_to"),
        )
    )


def _build_change_records(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one record per member and timestamp. ``content`` is null for a delete."""
    content = F.struct(*MEMBER_ATTRIBUTES)
    baseline = build_member_profiles(members).select(
        "member_id", content.alias("content")
    )
    change_records = with_safe_attributes(filter_valid_changes(changes)).select(
        "member_id",
        F.col("changed_at").alias("since"),
        "change_id",
        F.when(F.col("change_type") == UPSERT, content).alias("content"),
    )
    deduped = dedup_keep_last(
        change_records, ["member_id", "since"], ["change_id"]
    ).drop("change_id")
    day = F.coalesce(F.unix_date(F.col("since").cast("date")), F.lit(BASELINE_DAY))
    return union_all([baseline, deduped], fill_missing=True).withColumn("day", day)


def _get_adjacent_day_context(candidates: DataFrame) -> DataFrame:
    """Compute the cross-day versioning context for each member and day.

    Returns whether the day's first record differs from the previous state, the number of
    versions on earlier days, and the timestamp of the first change on a later day.
    """

    def null_if_first_of_day(col_name: str) -> Column:
        return F.when(~F.col("opens_day"), F.col(col_name))

    daily = candidates.groupBy("member_id", "day").agg(
        F.min(F.struct("since", "content")).alias("opening"),
        F.max(F.struct("since", "content")).alias("closing"),
        F.min(null_if_first_of_day("since")).alias("second_since"),
        F.count(null_if_first_of_day("content")).alias("later_versions"),
    )
    member_window = Window.partitionBy("member_id")
    differs = F.col("opening_differs")
    version_count = F.col("later_versions") + (
        differs & F.isnotnull("opening.content")
    ).cast("int")
    first_change = F.when(differs, F.col("opening.since")).otherwise(
        F.col("second_since")
    )
    later_days_window = member_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_content = F.lag("closing.content").over(member_window.orderBy("day"))
    flagged = daily.withColumn(
        "opening_differs", ~F.col("opening.content").eqNullSafe(prev_content)
    )
    return flagged.select(
        "member_id",
        "day",
        "opening_differs",
        (F.sum(version_count).over(member_window.orderBy("day")) - version_count).alias(
            "versions_before"
        ),
        F.min(first_change).over(later_days_window).alias("next_change"),
    )

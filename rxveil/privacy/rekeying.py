"""Token rotation and member erasure for the safe tables."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.masking import TokenKey, tokenize_id
from rxveil.operators.joins import lookup_join
from rxveil.privacy.safe_layer import identified, get_distinct_member_ids


def build_token_crosswalk(
    members: DataFrame, old_key: TokenKey, new_key: TokenKey
) -> DataFrame:
    """Return the ``new_token`` and ``old_token`` of each non-blank member id, omitting the id."""
    return get_distinct_member_ids(identified(members)).select(
        tokenize_id("member_id", new_key).alias("new_token"),
        tokenize_id("member_id", old_key).alias("old_token"),
    )


def build_rekey_mapping(crosswalk: DataFrame) -> DataFrame:
    """Map each old ``member_token`` to its ``owners`` count and new token (valid for one owner only)."""
    return crosswalk.groupBy(F.col("old_token").alias("member_token")).agg(
        F.count("*").alias("owners"), F.min("new_token").alias("new_token")
    )


def is_rekeyed(members_safe: DataFrame, crosswalk: DataFrame) -> bool:
    """Return whether every stored member already has a new token."""
    stored_tokens = members_safe.select(
        F.col("member_token").alias("new_token")
    ).dropna()
    return stored_tokens.join(crosswalk, "new_token", "left_anti").isEmpty()


def rekey(table: DataFrame, rekey_mapping: DataFrame) -> DataFrame:
    """Replace the tokens in a safe table, dropping rows whose token maps to multiple members.

    An unmatched token indicates a wrong old key or an incomplete member table, so it
    fails the job to prevent data loss.
    """
    is_unmatched = F.isnotnull("member_token") & F.isnull("owners")
    unmatched_error = F.raise_error(
        F.lit("a stored token belongs to no member under the old key")
    )
    return (
        _lookup_token(table, rekey_mapping, "left")
        .where(or_zero("owners") <= 1)
        .withColumn(
            "member_token",
            F.when(is_unmatched, unmatched_error).otherwise(F.col("new_token")),
        )
        .select(*table.columns)
    )


def drop_rows_with_tokens(table: DataFrame, tokens: DataFrame) -> DataFrame:
    """Drop rows that match any of the given tokens. Rows with a null token are kept."""
    return _lookup_token(table, tokens, "left_anti").select(*table.columns)


def count_token_rows(table: DataFrame, tokens: DataFrame) -> Row:
    """Count the ``rows`` and distinct ``members`` that match the given tokens."""
    return (
        table.groupBy("member_token")
        .count()
        .join(tokens, "member_token")
        .agg(or_zero(F.sum("count")).alias("rows"), F.count("*").alias("members"))
        .first()
    )


def _lookup_token(table: DataFrame, token_lookup: DataFrame, how: str) -> DataFrame:
    """Join on ``member_token``, salting skewed keys by partition id as safe rows have no unique id."""
    return lookup_join(
        table, token_lookup, "member_token", how, spread=F.spark_partition_id()
    )

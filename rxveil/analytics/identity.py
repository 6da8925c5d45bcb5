"""Entity resolution for people registered under more than one member id."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.functions.identifiers import is_valid_ssn
from rxveil.functions.masking import TokenKey, salted_digest
from rxveil.functions.text import is_blank, normalize_text
from rxveil.operators.components import connected_components
from rxveil.operators.joins import join_many_to_many, lookup_join
from rxveil.operators.near_match import find_pairs_one_edit_apart
from rxveil.privacy.safe_layer import deduplicate_members, identified, with_member_token
from rxveil.sources.scratch import checkpoint

# Values shared by more members than this are treated as placeholders and not used for linking.
PLACEHOLDER_THRESHOLD = 10
BLOCKING_COLUMNS = ("age_group", "county", "state")


def link_identities(
    members: DataFrame,
    key: TokenKey,
    placeholder_threshold: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Cluster member ids into persons by transitively linking shared SSNs and emails."""
    ssn = F.when(is_valid_ssn("ssn") & ~F.col("ssn").endswith("0000"), F.col("ssn"))
    email = F.when(F.col("email").contains("@"), F.lower(F.trim("email")))
    digests = F.array_compact(
        F.array(salted_digest(ssn, key), salted_digest(email, key))
    )
    records = checkpoint(
        with_member_token(deduplicate_members(identified(members)), key).select(
            "row_no", "member_token", digests.alias("values")
        )
    )
    identifiers = records.select("row_no", F.explode("values").alias("value"))
    shared_identifiers = (
        identifiers.groupBy("value")
        .agg(F.min("row_no").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, placeholder_threshold))
    )
    # Link each record to the first with the same identifier to avoid generating all pairs.
    edges = lookup_join(identifiers, shared_identifiers, "value").select(
        "row_no", "first_holder"
    )
    components = connected_components(edges)

    component_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("ids"))
    persons = lookup_join(
        components, component_sizes, "root", spread="node"
    ).unionByName(component_sizes.withColumn("node", F.col("root")))
    return records.join(
        persons.withColumnRenamed("node", "row_no"), "row_no", "left"
    ).select(
        "row_no",
        "member_token",
        F.coalesce("root", "row_no").alias("person_row_no"),
        F.coalesce("ids", F.lit(1)).alias("id_count"),
    )


def find_similar_members(members: DataFrame) -> DataFrame:
    """Find all member pairs in the same age band and county with names within edit distance 1.

    Distinct names are matched first, then members are joined back to the matching names only.
    """
    block_cols = list(BLOCKING_COLUMNS)
    normalized = deduplicate_members(identified(members)).withColumn(
        "name", normalize_text("member_name")
    )
    is_complete = F.least(*[F.length(column) for column in (*block_cols, "name")]) > 0
    # SSNs are only compared for equality, so store them as digests with an ephemeral salt.
    ssn = F.when(~is_blank("ssn"), salted_digest("ssn", TokenKey(secrets.token_hex())))
    records = checkpoint(
        normalized.where(is_complete).select(
            *block_cols, "name", "row_no", ssn.alias("ssn")
        )
    )

    names = records.groupBy(*block_cols, "name").count()
    exact_matches = names.where("count > 1").selectExpr(
        *block_cols, "name AS text_a", "name AS text_b"
    )
    matches = checkpoint(
        find_pairs_one_edit_apart(names, "name", within=block_cols).unionByName(
            exact_matches
        )
    )

    def with_suffix(suffix: str) -> DataFrame:
        return records.toDF(
            *block_cols, *[f"{column}_{suffix}" for column in ("text", "row_no", "ssn")]
        )

    left_matches = checkpoint(
        lookup_join(
            with_suffix("a"), matches, [*block_cols, "text_a"], spread="row_no_a"
        )
    )
    pairs = join_many_to_many(
        left_matches, with_suffix("b"), [*block_cols, "text_b"], "row_no_a", "row_no_b"
    )
    names_differ = F.col("text_a") != F.col("text_b")
    return pairs.where(names_differ | (F.col("row_no_a") < F.col("row_no_b"))).select(
        F.least("row_no_a", "row_no_b").alias("row_no_a"),
        F.greatest("row_no_a", "row_no_b").alias("row_no_b"),
        names_differ.cast("int").alias("name_distance"),
        F.coalesce(F.col("ssn_a") == F.col("ssn_b"), F.lit(False)).alias("same_ssn"),
    )

"""Merkle inclusion proofs for events extracted from a sealed audit log, verifiable without the log.

A proof lists the sibling digests on the path from an event to its batch's Merkle root, followed by
the previous batch's seal. Each step is a digest prefixed with 'L:' or 'R:'. To verify, start with
the event's digest, then concatenate each step's digest on the left or right and hash the pair. The
final hash is the batch's seal. A proof for a batch of a billion events takes 31 steps.

A proof shows that an event is unchanged since sealing, not that an extract is complete. It contains
no plaintext, but anyone who guesses every field of a neighbouring event could confirm the guess
against its digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.operators.joins import lookup_join
from rxveil.schemas import LONG, TEXT, build_schema, columns_of_type
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.seals import (
    BEFORE_THE_FIRST,
    LEVELS_PER_PASS,
    NUMBERED_EVENTS,
    SealedLog,
    compute_event_digest,
    compute_parent_digests,
)
from rxveil.sources.tables import create_table_via_arrow

LEFT, RIGHT = "L:", "R:"
# Match exactly one digest. With a longer step, a field's hash could be passed off as an event digest.
PROOF_STEP_PATTERN = r"\A[LR]:([0-9a-f]{64})\z"
NODE_KEY_COLUMNS = ["first_event_no", "place"]
CHAIN_LINK_SCHEMA = build_schema(
    first_event_no=LONG, **columns_of_type(TEXT, "last_step", "seal")
)


def with_proofs(
    events_df: DataFrame, sealed_log: SealedLog, levels_per_pass: int = LEVELS_PER_PASS
) -> DataFrame:
    """Add an inclusion ``proof`` and the expected ``seal`` to any subset of the log's events.

    Both are null for an ``event_no`` that was never sealed. Trees are processed ``levels_per_pass``
    levels at a time, so no task holds more than one subtree of that height.
    """
    chain = sealed_log.chain()
    event_numbers_df = events_df.select("event_no").distinct()
    max_leaf_index = max(
        (link.last_event_no - link.first_event_no for link in chain), default=0
    )
    paths_df = _build_merkle_paths(
        sealed_log.digests_of(chain),
        event_numbers_df,
        max_leaf_index.bit_length(),
        levels_per_pass,
    )
    links = [
        (link.first_event_no, LEFT + previous.seal, link.seal)
        for previous, link in zip([BEFORE_THE_FIRST, *chain], chain)
    ]
    batches_df = create_table_via_arrow(
        events_df.sparkSession, links, CHAIN_LINK_SCHEMA
    )
    proofs_df = lookup_join(
        paths_df, batches_df, "first_event_no", spread="event_no"
    ).select(
        "event_no", F.array_append("path", F.col("last_step")).alias("proof"), "seal"
    )
    joined_df = events_df.join(proofs_df.hint("merge"), "event_no", "left")
    return joined_df.select(*NUMBERED_EVENTS.names, "proof", "seal")


def verify_proofs(extract_df: DataFrame, trusted_seals_df: DataFrame) -> DataFrame:
    """Add ``is_proven``: whether an event's proof hashes to its seal and that seal is trusted.

    ``trusted_seals_df`` must have a ``seal`` column. Neither the log nor its digests are needed.
    """

    def apply_proof_step(digest: Column, step: Column) -> Column:
        sibling = F.regexp_extract(step, PROOF_STEP_PATTERN, 1)
        pair = F.when(step.startswith(LEFT), F.concat(sibling, digest)).otherwise(
            F.concat(digest, sibling)
        )
        return F.sha2(pair, 256)

    seals_df = trusted_seals_df.select(
        "seal", F.lit(True).alias("is_trusted")
    ).distinct()
    is_valid = F.col("is_trusted") & (
        F.aggregate("proof", compute_event_digest(), apply_proof_step) == F.col("seal")
    )
    return lookup_join(extract_df, seals_df, "seal", "left", spread="event_no").select(
        *extract_df.columns, is_valid.eqNullSafe(True).alias("is_proven")
    )


def _build_merkle_paths(
    digests_df: DataFrame,
    event_numbers_df: DataFrame,
    height: int,
    levels_per_pass: int,
) -> DataFrame:
    """Return the batch and the Merkle ``path`` to the root for each requested ``event_no``."""
    flagged_df = digests_df.join(
        event_numbers_df.withColumn("is_wanted", F.lit(True)), "event_no", "left"
    )
    nodes_df = stage_as_parquet(
        flagged_df.withColumn("place", F.col("event_no") - F.col("first_event_no")),
        "proofs",
    )
    empty_path = F.array().cast("array<string>").alias("path")
    paths_df = path_keys_df = nodes_df.where("is_wanted").select(
        "event_no", *NODE_KEY_COLUMNS, empty_path
    )
    for _ in range(0, height, levels_per_pass):
        subtrees_df = stage_as_parquet(
            _reduce_subtrees(nodes_df, levels_per_pass), "proofs"
        )
        subtree_index = F.shiftright("place", levels_per_pass)
        steps_df = subtrees_df.select("first_event_no", "wanted.*").dropna()
        paths_df = lookup_join(
            paths_df,
            steps_df,
            NODE_KEY_COLUMNS,
            spread="event_no",
            sample_from=path_keys_df,
        )
        paths_df = paths_df.withColumns(
            {"path": F.concat("path", "steps"), "place": subtree_index}
        ).drop("steps")
        path_keys_df = path_keys_df.withColumn("place", subtree_index)
        nodes_df = subtrees_df.where("coalesce(nth, 0) = 0").selectExpr(
            "first_event_no",
            "subtree AS place",
            "root AS digest",
            "nth IS NOT NULL AS is_wanted",
        )
    return paths_df


def _reduce_subtrees(nodes_df: DataFrame, levels: int) -> DataFrame:
    """Compute each subtree's ``root``, with one row per ``wanted`` node, or one if there are none."""

    def build_proof_steps(leaf_index: Column) -> Column:
        def build_step(level: int) -> Column:
            node_index = F.shiftright(leaf_index % 2**levels, level).cast("int")
            sibling_side = F.when(node_index % 2 == 1, LEFT).otherwise(RIGHT)
            return F.concat(
                sibling_side, F.get(F.col("tree")[level], node_index.bitwiseXOR(1))
            )

        steps = F.array_compact(F.array(*map(build_step, range(levels))))
        return F.struct(leaf_index.alias("place"), steps.alias("steps"))

    def append_parent_level(tree: Column, _: Column) -> Column:
        return F.array_append(tree, compute_parent_digests(F.element_at(tree, -1)))

    leaves = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    subtrees_df = nodes_df.groupBy(
        "first_event_no", F.shiftright("place", levels).alias("subtree")
    ).agg(
        F.aggregate(
            F.array_repeat(F.lit(0), levels), F.array(leaves), append_parent_level
        ).alias("tree"),
        F.collect_list(F.when(F.col("is_wanted"), F.col("place"))).alias("places"),
    )
    roots_df = subtrees_df.withColumn("root", F.col("tree")[levels][0])
    requested_paths = F.posexplode_outer(
        F.transform("places", build_proof_steps)
    ).alias("nth", "wanted")
    return roots_df.select("first_event_no", "subtree", "root", requested_paths)

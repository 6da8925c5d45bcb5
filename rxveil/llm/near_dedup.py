"""Near-duplicate detection: MinHash LSH finds candidates, exact Jaccard similarity verifies them.

An LSH bucket is never expanded into all pairs. Its documents join the candidate group of its
smallest id, the hub, and are first compared only with that hub, which connects a cluster of near
duplicates of any size in linear time. Only groups that still span several components are then
compared pairwise, and only across components, so no candidate edge that affects the result is lost.

Large groups, such as pages generated from one template, are first split by ``prefix_filter``. That
step is also exact, and avoids comparing texts that share only their template.

Comparisons run in tiles of a few hundred documents. Each text is shuffled once per tile, and a tile
emits only the edges that connect two components.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.functions.text import or_empty
from rxveil.llm.arrow_rows import to_record_batch, iter_record_batches, iter_row_chunks
from rxveil.llm.corpus import (
    document_texts,
    drop_ids,
    identified,
    keep_ids,
    deduplicate_by_id,
)
from rxveil.llm.minhash import CirculantMinHash, SimilarityConfig, lower_words
from rxveil.llm.prefix_filter import group_by_rare_shingles
from rxveil.operators.components import connected_components
from rxveil.operators.joins import lookup_join
from rxveil.session import get_shuffle_partitions
from rxveil.sources.scratch import stage_as_parquet

# A document's weight is its shingle count plus a fixed overhead, which bounds both the shingles
# and the documents per chunk.
DOCUMENT_WEIGHT = 256
CHUNK_WEIGHT = 1 << 16
# Groups with more than this many chunks outside their largest component are first compared with
# extra centres, as long as each round resolves this fraction of the remaining outer weight.
CROWDED_CHUNKS = 16
WORTHWHILE_SHARE = 0.1
# Up to this many outer chunks, pairwise comparison is cheaper than prefix filtering.
SEARCHED_CHUNKS = 2

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def find_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is at least
    the threshold. Each connected component is identified by its smallest id, the document kept.

    Null texts and texts without words have no shingles and match nothing. Rows without an id are
    dropped, rows that share an id count as one document, other columns are ignored, and empty
    input returns an empty result.
    """
    texts = document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sketches = stage_as_parquet(_compute_sketches(texts, resemblance), "sketches")
    canonical_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("original_id"))
    doc_digests = sketches.select("doc_id", "n_shingles", "digest")
    id_mapping = lookup_join(
        doc_digests, canonical_ids, "digest", "left", spread="doc_id"
    ).select(
        "doc_id", "n_shingles", F.coalesce("original_id", "doc_id").alias("original_id")
    )
    id_mapping = stage_as_parquet(id_mapping, "copies")

    originals = drop_ids(sketches, id_mapping.where("doc_id != original_id"))
    components = _find_components(
        stage_as_parquet(_build_candidate_groups(originals), "neighbourhoods"),
        texts,
        resemblance,
    )
    roots = components.withColumnRenamed("node", "original_id")
    component = F.coalesce("root", "original_id")
    return lookup_join(
        id_mapping, roots, "original_id", "left", spread="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    return drop_ids(docs, find_near_duplicates(docs, resemblance).where("NOT kept"))


def find_candidate_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each ``doc_id`` that shares an LSH bucket with a smaller id. Fast, but unverified."""
    texts = identified(docs, text=or_empty("text").cast("binary"))
    sketches = stage_as_parquet(_compute_sketches(texts, resemblance), "sketches")
    return _build_candidate_groups(sketches).select("doc_id").distinct()


def _compute_sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute each text's LSH band keys and a digest of its words for exact deduplication."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = None
        for rows in iter_row_chunks(batches):
            minhash = minhash or CirculantMinHash(resemblance)
            sketches = []
            for doc_id, text in rows:
                words = lower_words(text)
                shingles = resemblance.shingles(words)
                digest = hashlib.sha256(b" ".join(words)).digest() if words else None
                sketches.append(
                    (doc_id, len(shingles), digest, minhash.band_keys(shingles))
                )
            yield to_record_batch(sketches, SKETCH_SCHEMA)

    return texts.mapInArrow(sketch_batches, from_arrow_schema(SKETCH_SCHEMA))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` and ``weight`` with every ``hub`` of its buckets, excluding itself."""
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    banded = sketches.select(F.explode("bands").alias("bucket"), "doc_id", weight)
    hubs = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    # Prevent a broadcast: Spark's size estimate ignores the rows added by the explode.
    joined = lookup_join(banded.hint("merge"), hubs, "bucket", spread="doc_id")
    return joined.where("doc_id != hub").select("hub", "doc_id", "weight").distinct()


def _find_components(
    members: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its connected component."""
    ids = members.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")).distinct()
    texts = stage_as_parquet(keep_ids(texts, ids), "candidates")
    singletons = members.withColumn("component", F.col("doc_id"))
    hubs = members.select(
        "hub", F.col("hub").alias("doc_id"), F.col("hub").alias("component")
    )
    components = connected_components(
        _confirm(_build_star_tiles(hubs.distinct(), singletons), texts, resemblance)
    )

    def merge_components(
        current: DataFrame, tiles: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        edges = stage_as_parquet(
            _confirm(tiles, keep_ids(texts, candidates), resemblance), "links"
        )
        return (
            current if edges.isEmpty() else connected_components(current.union(edges))
        )

    members = members.withColumn("is_passive", F.lit(False))
    previous_weight = float("inf")
    while not (
        unresolved := stage_as_parquet(
            _find_unresolved_groups(members, components), "unsettled"
        )
    ).isEmpty():
        oversized = unresolved.where(
            F.col("is_outside") & (F.col("outer_chunks") > CROWDED_CHUNKS)
        )
        current_weight = oversized.agg(F.sum("weight")).first()[0] or 0
        if not 0 < current_weight < (1 - WORTHWHILE_SHARE) * previous_weight:
            unresolved = _split_large_groups(unresolved, components, texts, resemblance)
            return merge_components(
                components, _build_grid_tiles(unresolved), unresolved
            )
        sampled_centre = F.min_by(
            F.struct("doc_id", "component"), F.xxhash64("doc_id")
        ).alias("centre")
        centres = stage_as_parquet(
            oversized.groupBy("hub").agg(sampled_centre).select("hub", "centre.*"),
            "centres",
        )
        members = unresolved.join(centres, ["hub", "doc_id"], "left_anti")
        previous_weight = current_weight
        components = merge_components(
            components, _build_star_tiles(centres, members), unresolved
        )
    return components


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span several components.

    A group's inner members need not be compared with each other. They are its highest-weight
    ``component``, or its passive members if those weigh more. ``is_outside`` flags the rest, and
    ``outer_chunks`` and ``inner_chunks`` give the chunk count of each set.
    """
    roots = components.withColumnRenamed("node", "doc_id")
    labelled = members.join(roots, "doc_id", "left").select(
        "hub",
        "doc_id",
        "weight",
        "is_passive",
        F.coalesce("root", "doc_id").alias("component"),
    )
    heaviest = F.max(F.struct("weight", "component"))
    inner_weight = F.greatest(heaviest["weight"], F.sum("passive"))
    passive_weight = F.sum(F.when(F.col("is_passive"), F.col("weight"))).alias(
        "passive"
    )
    group_stats = (
        labelled.groupBy("hub", "component")
        .agg(F.sum("weight").alias("weight"), passive_weight)
        .groupBy("hub")
        .agg(
            F.when(heaviest["weight"] == inner_weight, heaviest["component"]).alias(
                "heaviest"
            ),
            _chunk_count(F.sum("weight") - inner_weight).alias("outer_chunks"),
            _chunk_count(inner_weight).alias("inner_chunks"),
        )
        .where("outer_chunks > 0")
    )
    joined = lookup_join(
        labelled, group_stats, "hub", spread="doc_id", sample_from=members
    )
    is_outside = F.coalesce(
        F.col("component") != F.col("heaviest"), ~F.col("is_passive")
    )
    return joined.withColumn("is_outside", is_outside).drop("heaviest")


def _split_large_groups(
    unresolved: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Regroup large candidate groups by their rare shingles, leaving small groups unchanged."""
    is_large = F.col("outer_chunks") > SEARCHED_CHUNKS
    if unresolved.where(is_large).isEmpty():
        return unresolved
    members = group_by_rare_shingles(
        keep_ids(texts, unresolved.where(is_large)), resemblance
    )
    members = stage_as_parquet(
        members.withColumn("weight", F.col("size") + DOCUMENT_WEIGHT), "regrouped"
    )
    remaining = unresolved.where(~is_large).unionByName(
        _find_unresolved_groups(members, components)
    )
    return stage_as_parquet(remaining, "unsettled")


def _build_star_tiles(centres: DataFrame, members: DataFrame) -> DataFrame:
    """Build tiles that each compare a group's centre with one chunk of its members."""
    chunk_counts = members.groupBy("hub").agg(
        _chunk_count(F.sum("weight")).alias("chunks")
    )
    centres = centres.join(chunk_counts, "hub")
    spokes = lookup_join(
        members, centres.select("hub", "chunks"), "hub", spread="doc_id"
    )
    centres = centres.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    spokes = spokes.withColumn("chunk", _assign_chunk(F.col("chunks")))
    tile = F.array("hub", "chunk")
    return _assign_to_tile(centres, tile, True, False).union(
        _assign_to_tile(spokes, tile, False, True)
    )


def _build_grid_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each outer chunk with itself and every later chunk, outer or inner."""
    n_outer, n_inner, is_outside = map(
        F.col, ("outer_chunks", "inner_chunks", "is_outside")
    )
    chunk = F.when(is_outside, _assign_chunk(n_outer)).otherwise(
        n_outer + _assign_chunk(n_inner)
    )
    n_tiles = F.when(is_outside, n_outer + n_inner).otherwise(n_outer)
    replicated = unresolved.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    other_chunk = F.col("other")
    tile = F.array("hub", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk))
    return _assign_to_tile(replicated, tile, chunk <= other_chunk, chunk >= other_chunk)


def _chunk_count(weight: Column) -> Column:
    return F.ceil(weight / CHUNK_WEIGHT)


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _assign_to_tile(
    rows: DataFrame, tile: Column, asks: Column | bool, answers: Column | bool
) -> DataFrame:
    """Assign rows to a tile as queries (``asks``), candidates (``answers``) or both.

    Within a tile, every query is compared with every candidate.
    """
    tile_columns = {"tile": tile, "asks": F.lit(asks), "answers": F.lit(answers)}
    return rows.withColumns(tile_columns).select("doc_id", "component", *tile_columns)


def _confirm(
    seats: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Verify the candidates in the tile assignments (``seats``) and return component edges."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            chain.from_iterable(iter_row_chunks(batches)), key=itemgetter(0)
        )
        edges = (
            edge
            for _, rows in tiles
            for edge in _find_similar_pairs_in_tile(list(rows), resemblance)
        )
        return iter_record_batches(edges, LINK_SCHEMA)

    tiled_texts = lookup_join(
        stage_as_parquet(seats, "seats"), texts, "doc_id", spread="tile"
    )
    # Fix the partition count so Spark does not coalesce partitions: tiles are small but CPU-heavy.
    return (
        tiled_texts.select("tile", "component", "asks", "answers", "text")
        .repartition(get_shuffle_partitions(seats.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_batches, from_arrow_schema(LINK_SCHEMA))
    )


def _find_similar_pairs_in_tile(
    rows: Sequence[tuple], resemblance: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of components linked by similar documents in one tile.

    Shingles are dictionary-encoded by their bytes, so intersection sizes are exact.
    """
    _, components, is_query, is_candidate, texts = zip(*sorted(rows))
    if not any(is_query) or not any(is_candidate):
        return
    shingle_ids: dict[bytes, int] = defaultdict(count().__next__)
    shingle_sets = (resemblance.shingles(lower_words(text)) for text in texts)
    encoded_sets = [
        np.fromiter(map(shingle_ids.__getitem__, shingles), np.intp)
        for shingles in shingle_sets
    ]
    candidates = np.flatnonzero(is_candidate)
    sizes = np.array([len(encoded_sets[i]) for i in candidates])
    candidate_shingles = np.concatenate([encoded_sets[i] for i in candidates])
    offsets = sizes.cumsum() - sizes

    labels = np.array(components)
    for query in np.flatnonzero(is_query):
        in_other_component = labels[candidates] != labels[query]
        if not in_other_component.any():
            continue
        in_query = np.zeros(len(shingle_ids), bool)
        in_query[encoded_sets[query]] = True
        overlap = np.add.reduceat(in_query[candidate_shingles], offsets, dtype=np.int64)
        is_similar = resemblance.is_reached(
            overlap, len(encoded_sets[query]) + sizes - overlap
        )
        for other_label in set(
            labels[candidates[in_other_component & is_similar]].tolist()
        ):
            yield other_label, int(labels[query])
            labels[labels == other_label] = labels[query]

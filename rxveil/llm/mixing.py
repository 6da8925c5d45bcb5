"""Mix sources to target weights using full epochs plus weighted sampling for the remainder.

Each source is repeated for as many full epochs as fit in its target. The remaining budget is filled
by sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential
key scaled by its quality, and documents are selected in key order until the word budget is reached.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import or_empty
from rxveil.llm.corpus import WORD, identified, named, deduplicate_by_id, words
from rxveil.llm.quality_rules import SYMBOL_PATTERN
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows, with_running_total
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import create_literal_table

# Either a mapping by source name (unlisted sources get 0), or a sequence cycled over the sources
# in code point order, with null last.
SourceWeights = Mapping[str | None, float] | Sequence[float]
WEIGHT_SCHEMA = "struct<source: string, weight: double>"
FULL_QUALITY_CHARS = 500


def prose_quality() -> Column:
    """Score text from 0 to 1, rewarding length up to a paragraph and penalising symbol density."""
    text = or_empty("text")
    length_score = F.least(F.length(text) / FULL_QUALITY_CHARS, F.lit(1.0))
    symbol_pct = (
        100.0 * F.regexp_count(text, F.lit(SYMBOL_PATTERN)) / (F.length(text) + 1)
    )
    return length_score / (1 + symbol_pct)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per ``doc_id``.

    Sizes are word counts. A budget of ``share`` times the total is allocated to sources by weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    A source's selected word count differs from its target by at most half its longest document.

    ``quality`` defaults to ``prose_quality``. Documents with null or non-positive quality are
    sampled last, and ties are broken by id. The result depends on the seed but not on the
    partitioning. Null is treated as a separate source, and texts with no words are never selected.
    Rows with a null id are dropped, rows that share an id count as one document, other columns are
    ignored, and empty input returns an empty result.
    """
    ranked = _rank_for_sampling(
        deduplicate_by_id(docs),
        weights,
        _sampling_key(quality, seed),
        share,
        max_epochs,
    )
    copies = F.col("epochs") + F.col("fits_the_rest").cast("long")
    return ranked.select(
        "doc_id",
        F.when(~F.col("source_key.is_null"), F.col("source_key.name")).alias("source"),
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document, with all its columns, as many times as ``plan_mix`` specifies.

    The plan is reduced to one row per source: its epoch count and cutoff sampling key. Keys are
    recomputed for each document, so ``quality`` must be deterministic. No text is shuffled unless
    there are too many sources to broadcast.
    """
    docs = deduplicate_by_id(docs)
    sort_key = _sampling_key(quality, seed)
    cutoff_key = F.max(F.when(F.col("fits_the_rest"), F.col("draw")))
    cutoffs = (
        _rank_for_sampling(docs, weights, sort_key, share, max_epochs)
        .groupBy("source_key")
        .agg(F.max("epochs").alias("epochs"), cutoff_key.alias("last_draw"))
    )
    rows = identified(
        docs.where(F.col("text").rlike(WORD)),
        source_key=_source_key(),
        draw=sort_key,
        row=F.struct(*map(named, docs.columns)),
    )
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    joined = lookup_join(
        rows, stage_as_parquet(cutoffs, "cuts"), "source_key", spread="doc_id"
    )
    return joined.select(F.inline(F.array_repeat("row", copies.cast("int"))))


def _rank_for_sampling(
    docs: DataFrame,
    weights: SourceWeights,
    sort_key: Column,
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Return each document's full ``epochs`` and remainder sample flag (``fits_the_rest``)."""
    n_words = F.size(words("text")).cast("long")
    keyed = stage_as_parquet(
        identified(docs, source_key=_source_key(), size=n_words, draw=sort_key), "draws"
    )
    sizes = keyed.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        stage_as_parquet(_with_weights(sizes, weights), "sources"), share, max_epochs
    )

    joined = lookup_join(keyed, sources, "source_key", spread="doc_id")
    ranked = with_running_total(joined, ["source_key"], "draw", "size")
    size, source_size, target = map(F.col, ("size", "source_size", "target"))
    epochs = F.floor(F.try_divide(target, source_size))
    is_sampled = F.col("running_total") - size / 2 < target - epochs * source_size
    return ranked.withColumns({"epochs": epochs, "fits_the_rest": is_sampled})


def _source_key() -> Column:
    """Build a null-safe join key that sorts the null source last."""
    name = F.col("source").cast("string")
    return F.struct(name.isNull().alias("is_null"), or_empty(name).alias("name"))


def _sampling_key(quality: Column | None, seed: int) -> Column:
    quality = prose_quality() if quality is None else quality
    doc_id = F.col("doc_id").cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5) / 2**52
    weight = F.nanvl(quality.cast("double"), F.lit(0.0))
    key = F.when(weight > 0, -F.log(uniform) / weight).otherwise(float("inf"))
    return F.struct(key.alias("key"), doc_id.alias("doc_id"))


def _with_weights(sizes: DataFrame, weights: SourceWeights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if is_mapping:
        table = create_literal_table(
            sizes.sparkSession, zip(weights, values), WEIGHT_SCHEMA
        )
        source_weights = table.select(_source_key().alias("source_key"), "weight")
        return sizes.join(source_weights, "source_key", "left").fillna(0.0, "weight")
    index = (F.col("position") - 1) % len(values)
    numbered = number_rows(sizes, ["source_key"]).rows
    return numbered.select(
        *sizes.columns, F.get(F.lit(values), index.cast("int")).alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate targets by weighted water-filling until the budget is spent or all are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(weight * scale, cap.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        scale = next_scale

"""Multi-pattern substring search whose query plan does not grow with the number of terms.

Each term is indexed by its rarest window of consecutive n-grams, counted across all terms. Texts
are sampled at a fixed stride, so each occurrence of a term yields exactly one of those n-grams. An
index hit gives only a candidate position and length. That substring is then joined to the terms,
which avoids a many-to-many join between the terms and texts that share an n-gram.

Positions are measured in UTF-8 bytes, so extracting a substring costs the same at any offset.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.binding import let
from rxveil.operators.joins import fits_broadcast, lookup_join
from rxveil.operators.relational import union_all
from rxveil.sources.scratch import stage_as_parquet


class IndexTier(NamedTuple):
    """Index settings for a range of term lengths. Longer terms use a larger stride."""

    gram_bytes: int
    stride: int

    @property
    def span(self) -> int:
        """Bytes covered by a term's indexed n-grams, which is the tier's minimum term length."""
        return self.gram_bytes + self.stride - 1


INDEX_TIERS = (IndexTier(1, 1), IndexTier(4, 1), IndexTier(6, 3), IndexTier(10, 7))


def find_terms(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return ``text_id``, ``term`` and ``start`` for each occurrence of a ``term`` in a ``text``.

    ``start`` is a 1-based byte position. Terms match as literal substrings, including overlapping
    and nested matches. Null and empty terms are ignored, and terms are deduplicated. ``texts_df``
    is scanned more than once, so materialise it first if it is expensive to compute.
    """
    texts_df = texts_df.select("text_id", F.col("text").cast("binary"))
    terms_df = (
        terms_df.select(F.col("term").cast("binary"))
        .where(F.length("term") > 0)
        .distinct()
    )
    tier_expr = sum(
        (F.length("term") >= tier.span).cast("int") for tier in INDEX_TIERS[1:]
    )
    terms_df = stage_as_parquet(terms_df.withColumn("tier", tier_expr), "terms")
    index_df = stage_as_parquet(_build_ngram_index(terms_df), "grams")
    tier_ids = sorted(
        tier_id for (tier_id,) in index_df.select("tier").distinct().collect()
    ) or [0]

    def find_tier_hits(tier_id: int) -> DataFrame:
        ngrams_df = stage_as_parquet(
            index_df.where(F.col("tier") == tier_id).drop("tier"), "grams"
        )
        sampled_df = texts_df.select(
            "text_id", F.inline(_sample_ngrams("text", *INDEX_TIERS[tier_id]))
        )
        matches_df = _lookup_exploded(
            sampled_df, ngrams_df, "gram", F.hash("text_id", "place")
        )
        start = (F.col("place") - F.col("offset")).alias("start")
        return matches_df.select("text_id", start, "length").where("start > 0")

    hits_by_text = union_all(map(find_tier_hits, tier_ids)).groupBy("text_id")
    spans_df = stage_as_parquet(
        hits_by_text.agg(F.collect_set(F.struct("start", "length")).alias("places")),
        "hits",
    )

    def extract_candidates(text: Column) -> Column:
        def add_substring(span: Column) -> Column:
            return span.withField(
                "term", F.substring(text, span["start"], span["length"])
            )

        return F.transform("places", add_substring)

    candidates_expr = F.inline(let(F.col("text"), extract_candidates))
    candidates_df = texts_df.join(spans_df, "text_id").select(
        "text_id", candidates_expr
    )
    full_length_df = candidates_df.where(F.length("term") == F.col("length"))
    matches_df = _lookup_exploded(
        full_length_df, terms_df.select("term"), "term", F.hash("text_id", "start")
    )
    return matches_df.select("text_id", F.col("term").cast("string"), "start")


def _sample_ngrams(text_col: str, ngram_size: Column | int, stride: int = 1) -> Column:
    """Return the position (``place``) and hash (``gram``) of an n-gram every ``stride`` bytes."""

    def sample(text: Column) -> Column:
        def build_ngram(position: Column) -> Column:
            ngram_hash = F.xxhash64(F.substring(text, position, ngram_size))
            return F.struct(position.alias("place"), ngram_hash.alias("gram"))

        last_start = F.length(text) - ngram_size + 1
        return F.when(
            last_start > 0,
            F.transform(F.sequence(F.lit(1), last_start, F.lit(stride)), build_ngram),
        )

    return let(F.col(text_col), sample)


def _build_ngram_index(terms_df: DataFrame) -> DataFrame:
    """Build an index of distinct ``tier``, ``gram``, ``offset`` in the term and term ``length``."""
    gram_bytes, stride = (
        F.lit(list(values))[F.col("tier")] for values in zip(*INDEX_TIERS)
    )
    ngrams_df = terms_df.select(
        F.unhex(F.sha2("term", 224)).alias("term_id"),
        "tier",
        F.length("term").alias("length"),
        F.inline(_sample_ngrams("term", gram_bytes)),
    )
    counts_df = stage_as_parquet(
        ngrams_df.groupBy("gram").count().where("count > 1"), "counts"
    )
    with_counts_df = _lookup_exploded(
        ngrams_df, counts_df, "gram", "term_id", "left"
    ).fillna(1, "count")
    sorted_ngrams = F.sort_array(
        F.collect_list(F.struct("place", "gram", "count"))
    ).alias("grams")

    def score_window(position: Column) -> Column:
        window_counts = F.slice("grams", position, stride)["count"]
        total = F.aggregate(
            window_counts, F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        return F.struct(total, position.alias("at"))

    rarest_window = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("grams") - stride + 1), score_window)
    )
    return (
        with_counts_df.groupBy("term_id", "tier", "length")
        .agg(sorted_ngrams)
        .select(
            "tier", "length", F.inline(F.slice("grams", rarest_window["at"], stride))
        )
        .select("tier", "gram", (F.col("place") - 1).alias("offset"), "length")
        .distinct()
    )


def _lookup_exploded(
    exploded_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table without ever broadcasting the exploded side.

    Spark's size estimate ignores the rows added by an explode.
    """
    return lookup_join(
        exploded_df if fits_broadcast(lookup_df) else exploded_df.hint("merge"),
        lookup_df,
        key,
        how,
        salt_by,
    )

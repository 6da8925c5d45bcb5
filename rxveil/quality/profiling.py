"""Column-level statistics for the raw sources. No statistic exposes a raw value."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.text import is_padded
from rxveil.operators.relational import union_all
from rxveil.schemas import SOURCE_FIELDS, source_file
from rxveil.sources.tables import RawSources, with_zero_rows


def aggregate_source_columns(
    sources: RawSources,
    fields: Mapping[str, Sequence[str]] = SOURCE_FIELDS,
    **measures: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per source column, with an aggregate for each named measure.

    Each source is scanned once, and only the aggregated results are unpivoted.
    """

    def build_measures_struct(source: str, column: str) -> Column:
        return F.struct(
            F.lit(source_file(source)).alias("file_name"),
            F.lit(column).alias("column_name"),
            *[measure(F.col(column)).alias(name) for name, measure in measures.items()],
        )

    return union_all(
        df.agg(
            F.array(
                *[build_measures_struct(source, name) for name in fields[source]]
            ).alias("columns")
        )
        for source, df in sources.by_name().items()
        if fields[source]
    ).select(F.inline("columns"))


def profile_columns(sources: RawSources) -> DataFrame:
    """Profile missing values, padding, cardinality, skew and value lengths per source column."""
    unpivoted = union_all(
        df.unpivot([], list(SOURCE_FIELDS[source]), "column_name", "value").select(
            F.lit(source_file(source)).alias("file_name"), "column_name", "value"
        )
        for source, df in sources.by_name().items()
    )
    declared_columns = [
        (source_file(source), name, "")
        for source, names in SOURCE_FIELDS.items()
        for name in names
    ]
    count = F.col("count")
    is_non_empty = F.col("value") != ""
    length = F.when(is_non_empty, F.length("value"))
    return (
        with_zero_rows(unpivoted.groupBy(*unpivoted.columns).count(), declared_columns)
        .groupBy("file_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            or_zero(F.sum(F.when(~is_non_empty, count))).alias("empty_cells"),
            or_zero(F.sum(F.when(is_padded("value"), count))).alias("padded_cells"),
            F.count_if(is_non_empty).alias("distinct_values"),
            or_zero(F.max(F.when(is_non_empty, count))).alias("top_value_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )

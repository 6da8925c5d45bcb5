"""Document handling and word tokenization shared by all corpus operators."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, or_empty
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet

# ASCII whitespace, as characters and as a regex. ``bytes.split`` uses the same six characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# A hash table of this many bitmaps, each covering 64 consecutive ids, takes about 50 MB.
MAX_BROADCAST_BITMAPS = 1_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def identified(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``doc_id`` and the given columns from rows with a non-null id.

    Operators start from this projection so their column names cannot collide with the caller's.
    """
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        *[column.alias(name) for name, column in columns.items()],
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The ids are checked first to avoid shuffling a table that has no duplicates.
    """
    docs = docs.where(F.isnotnull("doc_id"))
    if docs.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct(*map(named, docs.columns))
    max_row = F.max_by(row, F.struct(or_empty("text"), row.cast("string")))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` (null as ''), deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(identified(docs, text=or_empty("text")))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` appears in ``ids``."""
    return _filter_by_ids(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` does not appear in ``ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi- or anti-join ``docs`` against ``ids`` packed into bitmaps, broadcasting if few enough.

    Broadcasting avoids shuffling the texts for up to a million arbitrary ids, or any subset of 64
    million consecutive ids. Above the bitmap limit, this falls back to a regular shuffle join.
    """
    bitmap_index, bit_mask = _bitmap_position(F.col("doc_id"))
    bitmaps = ids.groupBy(bitmap_index.alias("stretch")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bitmaps = stage_as_parquet(bitmaps, "id-bitmaps")
    if bitmaps.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = F.broadcast(bitmaps)
    bitmap_index, bit_mask = _bitmap_position(docs["doc_id"])
    join_condition = (bitmap_index == bitmaps["stretch"]) & (
        bit_mask.bitwiseAND(bitmaps["bits"]) != 0
    )
    return docs.join(bitmaps, join_condition, how)


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    doc_id = doc_id.cast("long")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_id, 6), bit_mask

"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from the words of sampled texts. A
document is compressed with every dictionary and assigned the language with the smallest output.
Dictionaries and documents are lowercased and stripped of digits and punctuation, so that similar
formatting cannot determine the result.

Encoding a match costs about three bytes, so matching a syllable or short word saves nothing and
very short texts would tie. Each byte is therefore widened to two in both dictionaries and
documents. All texts use the same compression parameters, regardless of length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.functions.text import or_empty
from rxveil.llm.arrow_rows import to_record_batch, iter_row_chunks
from rxveil.llm.corpus import identified
from rxveil.operators.joins import lookup_join
from rxveil.sources.scratch import stage_as_parquet

UNDETERMINED = "und"
# Compress chunks independently, or a long text would mostly match itself, not the dictionary.
PART_BYTES = 2048
# A match must span four letters; shorter matches occur in any language.
COMPRESSION = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 7,
    "search_log": 1,
    "window_log": 24,
    "hash_log": 18,
    "chain_log": 18,
    "write_content_size": False,
}
# The second byte must differ from the first, or entropy coding would undo much of the widening.
SECOND_BYTES = bytes((byte + 85) % 256 for byte in range(256))
# Matches the words that remain after applying ``LETTERS_ONLY`` to lowercased text.
PLAIN_WORD = r"[a-z\x{80}-\x{10FFFF}]++"
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
PREDICTION_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("best_lang", pa.string()),
        ("margin", pa.float64()),
        ("lang", pa.string()),
    ]
)


def fit_dictionaries(
    labelled: DataFrame, texts_per_language: int = 64
) -> dict[str, bytes]:
    """Build a dictionary per non-null ``lang``, ordered by descending distinct text count.

    Each contains every word from up to ``texts_per_language`` full texts, sampled by hash from the
    distinct texts that contain a letter, so duplicates cannot bias the sample. Any number of
    languages is supported, but each adds a compression pass over the corpus. Unlabelled input
    returns no dictionaries.
    """
    candidates = labelled.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("lot"), "text")
    hashes = stage_as_parquet(candidates.drop("text").distinct(), "lots")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = stage_as_parquet(
        hashes.withColumn("n", rank).where(F.col("n") <= texts_per_language), "drawn"
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(PLAIN_WORD), 0)
    )
    word_counts = (
        lookup_join(
            candidates,
            sample,
            ["lang", "lot"],
            "left_semi",
            spread=F.spark_partition_id(),
        )
        .distinct()
        .select("lang", F.explode(words).alias("word"))
        .groupBy("lang", F.col("word").cast("binary").alias("word"))
        .count()
    )
    # Put the most frequent words last, where a match is cheapest to encode.
    contents = defaultdict(bytearray)
    for language, word, _ in sorted(word_counts.collect(), key=lambda row: row[::-1]):
        contents[language] += word + b" "
    languages = (
        hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    )
    return {language: bytes(contents[language]) for language, _ in languages}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, its ``margin`` and the accepted ``lang`` for each row.

    The margin (0 to 1) is the fraction of bytes the best dictionary saves over the second best on
    the full text, or 1 if there is only one dictionary. Below ``min_margin`` the prediction is
    rejected and ``lang`` is 'und'. Ties resolve to the earlier dictionary, with margin 0.

    Both labels are 'und' if the text is null or has no letters, or if there are no dictionaries.
    Rows with a null id are dropped, duplicate rows are classified separately, other columns are
    ignored, and empty input returns an empty result.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for rows in iter_row_chunks(batches):
            predictions = [(doc_id, *classifier.guess(text)) for doc_id, text in rows]
            results = [
                (
                    doc_id,
                    best_lang,
                    margin,
                    best_lang if margin >= min_margin else UNDETERMINED,
                )
                for doc_id, best_lang, margin in predictions
            ]
            yield to_record_batch(results, PREDICTION_SCHEMA)

    texts = identified(docs, text=or_empty("text").cast("binary"))
    return texts.mapInArrow(classify_batches, from_arrow_schema(PREDICTION_SCHEMA))


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = list(dictionaries)
        self.compressors = list(map(_build_compressor, dictionaries.values()))

    def guess(self, encoded: bytes) -> tuple[str, float]:
        """Return the predicted language and its margin."""
        decoded = encoded.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, decoded)):
            return UNDETERMINED, 0.0
        words = decoded.lower().encode().translate(LETTERS_ONLY).split()
        text = _widen_bytes(b" ".join([b"", *words, b""]))
        chunks = [
            text[start : start + PART_BYTES]
            for start in range(0, len(text), PART_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self.compressors
        ]
        best, *others = sorted(sizes)
        return self.languages[sizes.index(best)], (
            1 - best / others[0] if others else 1.0
        )


def _widen_bytes(text: bytes) -> bytes:
    widened = bytearray(2 * len(text))
    widened[::2], widened[1::2] = text, text.translate(SECOND_BYTES)
    return bytes(widened)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**COMPRESSION)
    dictionary = zstandard.ZstdCompressionDict(
        _widen_bytes(content), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)

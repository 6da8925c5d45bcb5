"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import records, get_sample_data_dir

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "one",
    "One",
    "two words",
    "two words",
    " two  words\n",
    "\x00\x00 nul \x00",
    "İstanbul ΣΑΣ Straße ＦＵＬＬ é 😀😀",
    "line\r\nline\r\n line\x85line\x1cline",
    "12 34 56",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count size key bucket slot shard position weight kept row digest line copies target length
    offset rank block to hub node root page pages source_key draw running_total _slice a.b
""".split()


def generate_text(rng: random.Random, word_count: int, vocabulary: int = 5000) -> str:
    """Generate lines of synthetic words mixed with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            chr(97 + int(digit)) for digit in str(1000 + rng.randrange(vocabulary))
        )

    return "".join(
        generate_word() + rng.choice(" " * 11 + "\n") for _ in range(word_count)
    ).strip()


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    """Build document rows numbered from 0, cycling through languages and sources, including null."""
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", "de", None][doc_id % 3],
            "source": ["web", "web", "books", None, "Wiki"][doc_id % 5],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in enumerate(texts)
    ]


def table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        3, "doc_id"
    )


def make_noisy_documents(
    spark: SparkSession, rows: list[dict], repeat: int = 0
) -> DataFrame:
    """Create documents with a null-id row, conflicting columns and the first ``repeat`` rows duplicated."""
    extra_rows = [
        {"doc_id": None, "text": rows[-1]["text"], "source": "web"},
        *rows[:repeat],
    ]
    return table(spark, rows + extra_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, dropping that column and asserting it is unique."""
    rows = records(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(
    table_name: str = "documents", scale: str = "sf0.001"
) -> list[dict]:
    """Read a table from the shared sample data as a list of dicts."""
    return pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()

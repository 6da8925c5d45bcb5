"""String and whitespace helpers shared by all checks.

Spark's ``trim`` only strips U+0020, so tabs, line breaks and no-break spaces are matched
with Unicode-aware patterns instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Resolve a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with '', since both represent an empty field."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    text = or_empty(text)
    # Fast path: nearly every value starts with a visible ASCII character and skips the regex.
    return ~(text.between("!", "~") | text.rlike(r"(?U)\S"))


def is_padded(text: ColumnOrName) -> Column:
    """Return true if the text has leading or trailing whitespace."""
    boundary_chars = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    return or_empty(boundary_chars).rlike(r"(?U)\s")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(or_empty(text)), r"(?U)\s+", " "))


def lower_words(text: ColumnOrName, pattern: str) -> Column:
    """Extract and lowercase all matches of ``pattern``, which must not match a space."""
    words = F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), " ")
    return F.array_remove(F.split(F.lower(words), " "), "")


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, in the given order. Labels cannot contain '|'."""
    joined = F.concat_ws(
        "|", *[F.when(cond, label) for label, cond in conditions.items()]
    )
    return F.array_remove(F.split(joined, r"\|"), "")

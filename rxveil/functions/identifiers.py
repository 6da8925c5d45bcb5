"""Detect and redact fixed-format identifiers using regular expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, as_column, or_empty

SSN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
PHONE = "[0-9]{3}-[0-9]{3}-[0-9]{4}"
MAILBOX_CHARACTER = "[A-Za-z0-9._%+-]"
DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

# Listed in redaction order: email comes first because it can contain any of the others.
# An email match may only start at the beginning of a run of mailbox characters or at the end of
# the previous match, which keeps the search linear on long pasted text.
IDENTIFIER_PATTERNS = {
    "email": rf"(?:\G|(?<!{MAILBOX_CHARACTER})){MAILBOX_CHARACTER}++@{DOMAIN}",
    "ssn": f"(?<![0-9]){SSN}(?![0-9])",
    "phone": f"(?<![0-9]){PHONE}(?![0-9])",
    "member": "(?<![A-Za-z0-9])[Mm][0-9]{5,}+(?![A-Za-z0-9])",
}
# Every match contains one of these characters, which are much cheaper to check than the regex.
PREFILTER_CHARS = {"email": "@", "ssn": "-", "phone": "-", "member": "0123456789"}


def is_valid_ssn(text: ColumnOrName) -> Column:
    """Return true if the entire text matches ddd-dd-dddd. Placeholders like 000-00-0000 pass."""
    return or_empty(text).rlike(rf"\A{SSN}\z")


def contains_identifier(text: ColumnOrName, identifier_type: str) -> Column:
    """Return true if the text contains a match for the given ``IDENTIFIER_PATTERNS`` entry."""
    return _may_contain(text, identifier_type) & or_empty(text).rlike(
        IDENTIFIER_PATTERNS[identifier_type]
    )


def count_identifiers(text: ColumnOrName, identifier_type: str) -> Column:
    """Count non-overlapping identifiers of the given type."""
    count = F.regexp_count(text, F.lit(IDENTIFIER_PATTERNS[identifier_type]))
    return F.when(_may_contain(text, identifier_type), count).otherwise(0)


def redact_identifier(text: ColumnOrName, identifier_type: str) -> Column:
    """Replace each identifier of the given type with a placeholder like '[SSN]'."""
    redacted = F.regexp_replace(
        text, IDENTIFIER_PATTERNS[identifier_type], f"[{identifier_type.upper()}]"
    )
    return F.when(_may_contain(text, identifier_type), redacted).otherwise(
        as_column(text)
    )


def _may_contain(text: ColumnOrName, identifier_type: str) -> Column:
    return reduce(
        operator.or_, map(or_empty(text).contains, PREFILTER_CHARS[identifier_type])
    )

"""Tokenization and masking of direct identifiers."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.feistel import MAX_BITS, permute
from rxveil.functions.text import ColumnOrName, as_column, is_blank, or_empty


@dataclass(frozen=True)
class TokenKey:
    """Tokenization settings: the secret salt and the token length in hex digits.

    For n members, about n^2 / 2 / 16^length pairs collide and are merged in every report.
    Use 12 digits for up to a million members, and 16 or more beyond that.

    If ``id_prefix`` is set, IDs with that prefix and up to ``id_digits`` digits are permuted
    instead of hashed, so they never collide. All other IDs then use the full digest.
    """

    salt: str = field(repr=False)
    length: int = 12
    id_prefix: str | None = None

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError("a token salt is required")
        if not 1 <= self.length <= 64:
            raise ValueError(f"token length must be from 1 to 64, not {self.length}")
        if self.id_prefix is not None and not 2 <= self.length <= MAX_BITS // 4:
            raise ValueError(f"permuted tokens have from 2 to {MAX_BITS // 4} digits")

    @property
    def id_digits(self) -> int:
        """Maximum number of digits in an ID that can be permuted (14 for a token length of 12)."""
        return len(str(16**self.length // 2)) - 1

    def check(self, nonce: str) -> str:
        """Return a fingerprint for verifying this key later without storing it."""
        token_format = (
            self.length if self.id_prefix is None else (self.length, self.id_prefix)
        )
        return hashlib.sha256(
            f"{nonce}|{token_format}|{self.salt}".encode()
        ).hexdigest()


def salted_digest(identifier: ColumnOrName, key: TokenKey) -> Column:
    """Return the full SHA-256 hex digest of ``identifier|salt``. The identifier is not trimmed."""
    return F.sha2(F.concat(identifier, F.lit(f"|{key.salt}")), 256)


def tokenize_id(identifier: ColumnOrName, key: TokenKey) -> Column:
    """Return a deterministic token like 'tok_349e85875ee4', or null for a blank identifier."""
    digest = salted_digest(identifier, key)
    if key.id_prefix is None:
        digits = F.substring(digest, 1, key.length)
    else:
        digits = F.coalesce(_permuted_digits(as_column(identifier), key), digest)
    return F.when(~is_blank(identifier), F.concat(F.lit("tok_"), digits))


def _permuted_digits(identifier: Column, key: TokenKey) -> Column:
    """Return the ID's permuted number as hex, or null if the ID does not match the key's format.

    A 1 is prepended to the digits to preserve leading zeros.
    """
    digits = F.substr(identifier, F.lit(len(key.id_prefix) + 1))
    matches = identifier.startswith(key.id_prefix) & digits.rlike(
        rf"\A[0-9]{{1,{key.id_digits}}}\z"
    )
    permuted = permute(
        F.concat(F.lit("1"), digits).try_cast("long"), 4 * key.length, key.salt
    )
    return F.when(matches, F.lpad(F.lower(F.hex(permuted)), key.length, "0"))


def mask_name(name: ColumnOrName) -> Column:
    """Mask a name to its first and last initials: 'A*** L***', 'A***' for one word, '' if blank."""
    initials = F.regexp_extract_all(or_empty(name), F.lit(r"(?U)(\S)\S*+"), 1)
    first = F.try_element_at(initials, F.lit(1))
    last = F.when(F.size(initials) > 1, F.try_element_at(initials, F.lit(-1)))
    return F.concat_ws(
        " ", *[F.concat(initial, F.lit("***")) for initial in (first, last)]
    )


def mask_email(email: ColumnOrName) -> Column:
    """Mask an email as 'm***@<domain>', or return '' if it has no '@'."""
    masked = F.concat(F.lit("m***@"), F.substring_index(email, "@", -1))
    return F.when(as_column(email).contains("@"), masked).otherwise("")


def mask_phone(phone: ColumnOrName) -> Column:
    """Mask a phone number as '***-***-1234'. Return '***' for under four digits and '' for null."""
    last_four = F.substring(F.regexp_replace(phone, "[^0-9]+", ""), -4, 4)
    return (
        F.when(F.length(last_four) == 4, F.concat(F.lit("***-***-"), last_four))
        .when(as_column(phone).isNotNull(), "***")
        .otherwise("")
    )

"""Redact personal data from free text using patterns, dictionary lookups and context rules.

Names and diagnoses have no fixed format, so they are detected by dictionary and context. The
dictionary grows with the member table, so it is joined, never collected. Each word is assigned a
one-character role, regex rules run over the resulting role string, and that string drives redaction.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.identifiers import (
    IDENTIFIER_PATTERNS,
    count_identifiers,
    redact_identifier,
)
from rxveil.functions.text import ColumnOrName, lower_words, or_empty
from rxveil.models.tagger import ENTITY_TYPES, WordTagger
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import with_computed_once
from rxveil.privacy.dictionary import (
    AMBIGUOUS,
    DIAGNOSIS,
    FAMILIAR,
    MIN_FUZZY_MATCH_LENGTH,
    NAME,
    NAME_PART,
    ORDINARY,
    ORGANISATION,
    WORD_PATTERN,
    build_dictionary,
    phrase_signature,
)
from rxveil.session import run_concurrently
from rxveil.sources.scratch import stage_as_parquet

NO_ROLE = "."
# Roles derived from a word's spelling: an organisation suffix, a title, or a capitalised word
# that is not in the dictionary.
ENDING, TITLE, UNFAMILIAR = "STU"
ORGANISATION_SUFFIXES = """
    advantage basic care choice clinic county flex health hospital pharmacy plus prime rx select
""".split()
TITLES = ["dr", "miss", "mr", "mrs", "ms", "mx", "prof"]
NAME_LIKE_PATTERN = f"[{NAME_PART}{UNFAMILIAR}]"
# (pattern, replacement role) pairs, applied to the role string in order.
CONTEXT_RULES = (
    (f"(?<![{NAME}{NAME_PART}{TITLE}]){NAME_LIKE_PATTERN}(?={ENDING})", NO_ROLE),
    (f"{NAME_PART}|(?<=[{TITLE}{UNFAMILIAR}]){UNFAMILIAR}", NAME),
    (f"{UNFAMILIAR}(?={NAME})|(?<={NAME}){UNFAMILIAR}", NAME),
)
REDACTION_MARKERS = {NAME: "[NAME]", DIAGNOSIS: "[DIAGNOSIS]"}
IDENTIFIER_MARKERS = [
    (pattern, f"[{id_type.upper()}]")
    for id_type, pattern in IDENTIFIER_PATTERNS.items()
]
# Word shapes. Capitalisation carries no signal in all-uppercase or all-lowercase text.
CAPITALISED, SMALL, UNKNOWN_CASE = "X", "x", "?"
# Number of missed annotations tolerated per name.
OVERLOOKED_MARKS = 2
# Multi-word terms are bucketed by first-word hash and only looked up where that bucket matches.
FIRST_WORD_BUCKETS = 65536
# To bound its size, a bucket lists term lengths up to this limit and stores longer ones as a range.
LISTED_LENGTHS = 256


def redact_identifier_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Redact emails, SSNs, phone numbers and member ids in a column, and count the ``redactions``."""
    df = df.withColumn("redactions", F.lit(0))
    for id_type in IDENTIFIER_PATTERNS:
        redaction_count = F.col("redactions") + count_identifiers(text_col, id_type)
        df = df.withColumns(
            {
                text_col: redact_identifier(text_col, id_type),
                "redactions": redaction_count,
            }
        )
    return df


def deidentify(
    df: DataFrame,
    text_col: str,
    members: DataFrame,
    organisations: DataFrame | None = None,
    annotations: DataFrame | None = None,
    min_fuzzy_match_length: int = MIN_FUZZY_MATCH_LENGTH,
) -> DataFrame:
    """Redact structured identifiers, person names and diagnoses in a column, and count each type.

    Any part of a member's name is redacted, unless it is a common word in lowercase or part of
    a plan, pharmacy or place name, such as one of the ``organisations``. An unknown capitalised
    word next to a name, a title or another such word is also treated as a name. Diagnoses include
    common ones and those in the member table, of any length. Terms of at least
    ``min_fuzzy_match_length`` characters also match with one letter deleted or two transposed;
    the minimum prevents false positives such as 'ids' for 'aids'.

    If ``annotations`` provides labelled questions, they are used to learn additional names,
    diagnoses and common words. Otherwise, non-member names are detected only by capitalisation.
    """

    def prepare_texts() -> DataFrame:
        redacted = redact_identifier_patterns(df, text_col)
        word_features = F.struct(
            F.monotonically_increasing_id().alias("text_no"), *_word_columns(text_col)
        )
        return stage_as_parquet(redacted.withColumn("_worded", word_features), "texts")

    examples = (
        None
        if annotations is None
        else stage_as_parquet(_build_training_examples(annotations), "examples")
    )
    non_sensitive_words = (
        None if examples is None else _learn_non_sensitive_words(examples)
    )
    term_sources = members, organisations, non_sensitive_words
    texts, dictionary, tagger = run_concurrently(
        df.sparkSession,
        prepare_texts,
        lambda: stage_as_parquet(
            build_dictionary(*term_sources, min_fuzzy_match_length), "dictionary"
        ),
        lambda: None if examples is None else WordTagger.fit(examples),
    )
    word_features = texts.select("_worded.*")
    matches = _find_dictionary_matches(word_features, dictionary)
    if tagger is not None:
        role = F.when(F.col("kind") == "name", NAME).otherwise(DIAGNOSIS)
        matches = matches.union(
            tagger.tag(word_features).select("text_no", "place", role)
        )

    tagged_texts = texts.join(
        _build_role_strings(matches),
        F.col("_worded.text_no") == F.col("_text_no"),
        "left",
    )
    roles = F.col("_roles")
    return with_computed_once(tagged_texts, {"_roles": _apply_context_rules()}).select(
        *[
            (
                _replace_sensitive_spans(text_col).alias(text_col)
                if name == text_col
                else name
            )
            for name in df.columns
        ],
        F.regexp_count(roles, F.lit(f"{NAME}+")).alias("names_removed"),
        F.regexp_count(roles, F.lit(f"{DIAGNOSIS}+")).alias("diagnoses_removed"),
        F.col("redactions").alias("identifiers_removed"),
    )


def _word_columns(text: ColumnOrName) -> list[Column]:
    """Return array columns of the text's lowercased ``words`` and their case ``shapes``."""
    text = or_empty(text)
    raw_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    is_mixed_case = text.rlike(r"\p{Ll}") & text.rlike(r"(?<![\[A-Z])\p{Lu}")

    def get_word_shape(word: Column) -> Column:
        return F.when(
            word.rlike(r"\A[\p{Lu}\p{Lo}][\p{L}\p{M}]*\z"), CAPITALISED
        ).otherwise(SMALL)

    unknown_shapes = F.array_repeat(F.lit(UNKNOWN_CASE), F.size(raw_words))
    shapes = F.when(is_mixed_case, F.transform(raw_words, get_word_shape)).otherwise(
        unknown_shapes
    )
    return [lower_words(text, WORD_PATTERN).alias("words"), shapes.alias("shapes")]


def _build_training_examples(annotations: DataFrame) -> DataFrame:
    """Label each word of the reviewed questions, ignoring malformed annotations."""
    question = or_empty("question")

    def redact(text: Column) -> Column:
        return reduce(
            lambda acc, rule: F.regexp_replace(acc, *rule), IDENTIFIER_MARKERS, text
        )

    def count_prefix_words(prefix_length: Column) -> Column:
        return F.regexp_count(
            redact(F.left(question, prefix_length)), F.lit(WORD_PATTERN)
        )

    def is_well_formed(span: Column) -> Column:
        max_length = F.length(question) + 1 - span["start"].cast("long")
        return (
            span["kind"].isin(*ENTITY_TYPES)
            & (span["start"] >= 1)
            & span["length"].between(1, max_length)
        )

    def to_word_span(span: Column) -> Column:
        return F.struct(
            count_prefix_words(span["start"] - 1).alias("first"),
            (count_prefix_words(span["start"] + span["length"] - 1) - 1).alias("last"),
            F.array_position(F.lit(list(ENTITY_TYPES)), span["kind"]).alias("label"),
        )

    def get_label(word: Column, position: Column) -> Column:
        covering_spans = F.filter(
            "spans", lambda span: position.between(span["first"], span["last"])
        )
        return F.coalesce(F.get(covering_spans, 0)["label"], F.lit(0))

    spans = F.transform(F.filter("marks", is_well_formed), to_word_span).alias("spans")
    example_columns = F.inline(
        F.array(F.struct(*_word_columns(redact(question)), spans))
    )
    return (
        annotations.where(F.isnotnull("marks"))
        .select(F.col("text_id").alias("text_no"), example_columns)
        .select(
            "text_no",
            "words",
            "shapes",
            F.transform("words", get_label).alias("labels"),
        )
    )


def _learn_non_sensitive_words(examples: DataFrame) -> DataFrame:
    """Find mostly unlabelled words: ``ORDINARY`` if lowercase in mixed-case text, else ``FAMILIAR``."""
    is_unlabelled = F.col("labels") == 0
    name_count = F.count_if(F.col("labels") == ENTITY_TYPES.index("name") + 1)
    role = F.when(
        F.count_if(is_unlabelled & (F.col("shapes") == SMALL)) > name_count, ORDINARY
    ).when(F.count_if(is_unlabelled) > name_count + OVERLOOKED_MARKS, FAMILIAR)
    return (
        examples.select(F.inline(F.arrays_zip("words", "shapes", "labels")))
        .groupBy(F.col("words").alias("term"))
        .agg(role.alias("role"))
        .where(F.isnotnull("role"))
    )


def _find_dictionary_matches(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the position (``place``) and ``role`` of each word in a matched dictionary term."""

    def to_bucket(word_hash: Column) -> Column:
        return F.pmod(word_hash, F.lit(FIRST_WORD_BUCKETS)).alias("bucket")

    size = F.col("size")
    is_listed = F.col("size") <= LISTED_LENGTHS
    lengths_by_bucket = (
        dictionary.where(size > 1)
        .groupBy(to_bucket(F.col("opener")))
        .agg(
            F.collect_set(F.when(is_listed, size)),
            F.min(F.when(~is_listed, size)),
            F.max(size),
        )
        .toDF("bucket", "lengths", "first_unlisted", "longest")
    )
    start = F.col("start")
    length = F.col("length")
    term = F.col("term")
    words = texts.select(
        "text_no", "words", F.posexplode("words").alias("start", "word")
    )
    max_length = F.least(F.coalesce("longest", F.lit(1)), F.size("words") - start)
    unlisted_lengths = F.when(
        max_length >= F.col("first_unlisted"), F.sequence("first_unlisted", max_length)
    )
    listed_lengths = F.coalesce(F.array_append("lengths", 1), F.lit([1]))
    phrase = F.when(length > 1, F.array_join(F.slice("words", start + 1, length), " "))
    ngrams = (
        words.select("*", to_bucket(F.hash("word")))
        .join(F.broadcast(lengths_by_bucket), "bucket", "left")
        .withColumn(
            "length",
            F.explode(
                F.coalesce(F.concat(listed_lengths, unlisted_lengths), listed_lengths)
            ),
        )
        .where(start + length <= F.size("words"))
        .select("text_no", start, length, F.coalesce(phrase, "word").alias("term"))
        .withColumn("term", F.explode(F.array(term, phrase_signature(term, length))))
        .where(term.isNotNull())
    )
    positions = F.explode(F.sequence(start, start + length - 1))
    matches = lookup_join(ngrams, dictionary, "term", spread="text_no")
    return matches.select("text_no", positions.alias("place"), "role")


def _build_role_strings(matches: DataFrame) -> DataFrame:
    """Build a role string per matched text, one character per word up to the last match, e.g. 'o.PP.D'."""

    def pad_role(match: Column, index: Column) -> Column:
        """Left-pad the role over unmatched words. A repeat match on a word yields an empty string."""
        previous_position = F.coalesce(F.get("hits", index - 1)["place"], F.lit(-1))
        return F.lpad(match["role"], match["place"] - previous_position, NO_ROLE)

    return (
        matches.groupBy(F.col("text_no").alias("_text_no"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("hits"))
        .select(
            "_text_no", F.array_join(F.transform("hits", pad_role), "").alias("_roles")
        )
    )


def _apply_context_rules() -> Column:
    """Return the role string after applying spelling-based roles and ``CONTEXT_RULES``."""

    def resolve_role(part: Column, position: Column) -> Column:
        word = part["word"]
        matched_role = F.coalesce(part["role"], F.lit(NO_ROLE))
        return (
            F.when(word.isin(TITLES), TITLE)
            .when(
                matched_role.isin(*REDACTION_MARKERS, ORGANISATION)
                | (part["shape"] != CAPITALISED),
                matched_role,
            )
            .when(word.isin(ORGANISATION_SUFFIXES), ENDING)
            .when((matched_role == AMBIGUOUS) & (position > 0), NAME_PART)
            .when(matched_role == NO_ROLE, UNFAMILIAR)
            .otherwise(matched_role)
        )

    parts = F.arrays_zip(
        F.col("_worded.words").alias("word"),
        F.col("_worded.shapes").alias("shape"),
        F.split(F.coalesce("_roles", F.lit(NO_ROLE)), "").alias("role"),
    )
    roles = F.array_join(F.transform(parts, resolve_role), "")
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), CONTEXT_RULES, roles)


def _replace_sensitive_spans(text_col: str) -> Column:
    """Replace each span of consecutive words that share a sensitive role with one marker."""
    parts = F.arrays_zip(
        F.split(text_col, WORD_PATTERN).alias("gap"),
        F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0).alias("word"),
        F.split("_roles", "").alias("role"),
        F.split(F.concat(F.lit(NO_ROLE), "_roles"), "").alias("role_before"),
    )

    def redact_part(part: Column) -> Column:
        marker = F.coalesce(
            *[
                F.when(part["role"] == role, tag)
                for role, tag in REDACTION_MARKERS.items()
            ]
        )
        continues_span = marker.isNotNull() & (part["role"] == part["role_before"])
        segment = F.concat_ws("", part["gap"], F.coalesce(marker, part["word"]))
        return F.when(continues_span, "").otherwise(segment)

    redacted = F.array_join(F.transform(parts, redact_part), "")
    return F.when(
        F.col("_roles").rlike("|".join(REDACTION_MARKERS)), redacted
    ).otherwise(F.col(text_col))

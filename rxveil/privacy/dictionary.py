"""The de-identification dictionary: known terms and the role each assigns to its words.

A term is a sequence of lowercase words separated by single spaces, and its role is a one-letter
code. Word frequency in the texts is ignored, so frequently mentioned people are equally protected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import lower_words
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import collection_literal, union_all
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import RawSources, create_literal_table

# Treat an existing redaction marker as a single word so that no part of it can match a term.
WORD_PATTERN = r"\[[A-Z]++\]|[\p{L}\p{M}\p{N}]++"
CAPITALISED_WORD_PATTERN = r"(?<![\p{L}\p{M}])[\p{Lu}\p{Lo}][\p{L}\p{M}]*+"
# If a word has several roles, the one that sorts first takes precedence. A word is ambiguous if it
# is both ordinary and part of a member's name, like 'Will'. A familiar word, like a county, is
# known only in capitalised form, which never exempts it from matching a member's name.
DIAGNOSIS, NAME, ORGANISATION, NAME_PART, AMBIGUOUS, FAMILIAR, ORDINARY = "DNOPQfo"

# Matches free-text remarks appended to a name or diagnosis during data entry.
REMARK_PATTERN = r"(?is)(;| - | c/o ).*"
# Stop words and domain vocabulary, treated as ordinary even if absent from the labelled texts.
COMMON_WORDS = """
    a about after all also am an and any are as at be been before between both but by can could
    did do does each for from get give had has have he her hi his how i if in into is it its last
    list many may me more most much my next no none not now of on one or our over per please she
    should show since so some still take tell than thanks that the their them then there these they
    this to top under up us was we were what when where which who why will with would you your
    active age amount average board claim claims class compare cost count county coverage drug
    enrolled enrollment epo executive high hmo ma member members month monthly name paid pbm
    pharmacy plan plans ppo quarter report risk rx score spend ssn summary total trend type year
""".split()
DIAGNOSIS_PLACEHOLDERS = ("none", "na", "nan", "null", "no", "unknown")
# Lay terms for conditions, which users type instead of the member system's terminology.
COMMON_DIAGNOSES = (
    "aids",
    "alzheimer",
    "anxiety",
    "arthritis",
    "asthma",
    "bipolar",
    "cancer",
    "ckd",
    "copd",
    "dementia",
    "depression",
    "diabetes",
    "diabetic",
    "diabetics",
    "epilepsy",
    "heart failure",
    "hepatitis",
    "hiv",
    "hypertension",
    "kidney disease",
    "leukemia",
    "schizophrenia",
)
# Typo variants of shorter terms collide with other words.
MIN_FUZZY_MATCH_LENGTH = 6
SIGNATURE_AFFIX_LENGTH = 40


def organisation_names(sources: RawSources) -> DataFrame:
    """Return each distinct plan, pharmacy, drug class and county ``name``.

    These often resemble personal names.
    """
    name_columns = {
        "members": ["county"],
        "enrollment": ["plan_name"],
        "pharmacy_claims": ["pharmacy_name", "drug_class"],
    }
    return union_all(
        df.select(F.explode(F.array(*name_columns[source])).alias("name"))
        for source, df in sources.by_name().items()
    ).distinct()


def phrase_signature(phrase: Column, word_count: Column) -> Column:
    """Combine a long phrase's prefix, suffix, word count and length; null for a short phrase.

    All typos between the prefix and suffix map to the same few signatures, so a diagnosis of any
    length needs only a bounded number of short dictionary entries.
    """
    sizes = [size.cast("string") for size in (word_count, F.length(phrase))]
    affixes = F.left(phrase, F.lit(SIGNATURE_AFFIX_LENGTH)), F.right(
        phrase, F.lit(SIGNATURE_AFFIX_LENGTH)
    )
    return F.when(
        F.length(phrase) > 2 * SIGNATURE_AFFIX_LENGTH,
        F.concat_ws("…", *affixes, *sizes),
    )


def build_dictionary(
    members: DataFrame,
    organisations: DataFrame | None,
    learned_terms: DataFrame | None,
    min_mistyped_length: int = MIN_FUZZY_MATCH_LENGTH,
) -> DataFrame:
    """Return each ``term`` with its ``role``, word count (``size``) and first-word hash (``opener``).

    ``learned_terms`` supplies additional ordinary and familiar terms.
    """
    common_word = F.explode(collection_literal(COMMON_WORDS, "array<string>")).alias(
        "term"
    )
    common_terms = members.sparkSession.range(0, 1, numPartitions=1).select(common_word)
    non_sensitive_terms = common_terms.withColumn("role", F.lit(ORDINARY))
    if learned_terms is not None:
        non_sensitive_terms = stage_as_parquet(
            non_sensitive_terms.unionByName(learned_terms), "words"
        )
    ordinary_terms = non_sensitive_terms.where(F.col("role") == ORDINARY).select("term")
    diagnosis_terms = _build_diagnosis_terms(members, min_mistyped_length)
    term_dfs = [
        _build_name_terms(members, ordinary_terms),
        diagnosis_terms,
        non_sensitive_terms,
    ]
    if organisations is not None:
        # Skip single words, which lack context: a member who shares a county's name stays protected.
        words = lower_words("name", WORD_PATTERN)
        organisation_columns = F.array_join(words, " ").alias("term"), F.lit(
            ORGANISATION
        ).alias("role")
        term_dfs.append(
            organisations.where(F.size(words) > 1).select(*organisation_columns)
        )
    is_ambiguous = (F.min("role") == NAME_PART) & (F.max("role") == ORDINARY)
    role = F.when(is_ambiguous, AMBIGUOUS).otherwise(F.min("role"))
    term = F.col("term")
    word_count = F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1
    key_columns = {
        "term": F.coalesce(
            F.when(F.col("role") == DIAGNOSIS, phrase_signature(term, word_count)), term
        ),
        "size": word_count,
        "opener": F.hash(F.substring_index(term, " ", 1)),
    }
    return (
        union_all(term_dfs)
        .withColumns(key_columns)
        .groupBy(*key_columns)
        .agg(role.alias("role"))
    )


def _tokenize_name(name_column: str) -> Column:
    """Strip any remark from a name and split it into lowercase words, given name first."""
    cleaned_name = F.regexp_replace(name_column, REMARK_PATTERN, "")
    return lower_words(
        F.regexp_replace(cleaned_name, r"\A([^,]++),([^,]++)\z", "$2 $1"), WORD_PATTERN
    )


def _build_name_terms(members: DataFrame, ordinary_terms: DataFrame) -> DataFrame:
    """Build terms for all name parts, plus full names that contain an ordinary word."""
    remark_words = lower_words(
        F.regexp_extract("member_name", REMARK_PATTERN, 0), CAPITALISED_WORD_PATTERN
    )
    names = members.select(
        _tokenize_name("member_name").alias("words"), remark_words.alias("others")
    )
    names = stage_as_parquet(names, "names")
    first_name = F.try_element_at("words", F.lit(1))
    last_name = F.try_element_at("words", F.lit(-1))
    name_part = F.explode(
        F.concat("words", "others", F.array(F.concat(first_name, last_name)))
    ).alias("term")
    is_more_than_initial = F.col("term").rlike(r"\p{L}\p{M}*\p{L}|\p{Lo}")
    name_parts = names.select(name_part, F.lit(NAME_PART).alias("role")).where(
        is_more_than_initial
    )

    exploded_names = names.where(F.size("words") > 1).withColumn(
        "term", F.explode("words")
    )
    ambiguous_names = lookup_join(
        exploded_names, ordinary_terms, "term", "left_semi", spread="words"
    )
    name_variants = F.array(
        F.array_join("words", " "), F.concat_ws(" ", first_name, last_name)
    )
    return name_parts.union(
        ambiguous_names.select(F.explode(name_variants), F.lit(NAME))
    )


def _build_diagnosis_terms(members: DataFrame, min_mistyped_length: int) -> DataFrame:
    """Build terms for each diagnosis, its single-character deletions and adjacent transpositions.

    Between the prefix and suffix used by ``phrase_signature``, edits at one letter and one space
    cover all other positions.
    """
    recorded_diagnoses = members.select("chronic_condition").distinct()
    words = lower_words(
        F.regexp_replace("chronic_condition", REMARK_PATTERN, ""), WORD_PATTERN
    )
    recorded_diagnoses = recorded_diagnoses.select(
        F.array_join(words, " ").alias("term")
    )
    common_diagnoses = create_literal_table(
        members.sparkSession, zip(COMMON_DIAGNOSES), recorded_diagnoses.schema
    )
    term, pos = F.col("term"), F.col("place")
    prefix = F.left(term, pos - 1)
    char = F.substring(term, pos, 1)
    deletion = F.concat(prefix, F.substr(term, pos + 1))
    transposition = F.concat(
        prefix, F.substring(term, pos + 1, 1), char, F.substr(term, pos + 2)
    )
    variants = F.when(F.length(term) < min_mistyped_length, F.array(term))
    term_length = F.length(term)
    space_pos = F.greatest(F.locate(" ", term, SIGNATURE_AFFIX_LENGTH + 1), F.lit(1))
    edit_positions = F.concat(
        F.sequence(F.lit(1), F.least(term_length, F.lit(SIGNATURE_AFFIX_LENGTH + 2))),
        F.array(space_pos),
        F.sequence(
            F.greatest(term_length - SIGNATURE_AFFIX_LENGTH, F.lit(1)), term_length
        ),
    )
    return (
        recorded_diagnoses.where(
            term.rlike(r"\p{L}{2}") & ~term.isin(*DIAGNOSIS_PLACEHOLDERS)
        )
        .union(common_diagnoses)
        .withColumn("place", F.explode(F.array_distinct(edit_positions)))
        .select(
            F.explode(variants.otherwise(F.array(term, deletion, transposition))).alias(
                "term"
            ),
            F.lit(DIAGNOSIS).alias("role"),
        )
    )

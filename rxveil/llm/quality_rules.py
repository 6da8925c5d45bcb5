"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

Every count is a built-in expression on the row's own text, so the job is a single scan with
no shuffle and no Python UDFs.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.binding import let
from rxveil.functions.text import ColumnOrName, labels_where, or_empty
from rxveil.llm.corpus import SPACES, WORD, identified, words
from rxveil.llm.expressions import count_where

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*+[-*•‣◦]\s"
WINDOW_WORDS = 5
# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was with on as by be this are at from have not
    de la le et les des en un du une que est pour qui dans au par pas sur avec il ce
    der die und in den von zu das sich mit auf des für im ist dem nicht ein eine als
    de la que el en y los se las del un por con no una para es su al lo como más
""".split()
# Matches a letter that none of those four languages uses.
FOREIGN_LETTER_PATTERN = r"[^\x00-\xFFŒœ\P{L}]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_foreign_letters",
    "n_stop_words",
    "n_repeat_words",
    "n_echo_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class Rule(NamedTuple):
    """Inclusive bounds on the ratio ``count / per``, or on the raw count if ``per`` is unset.

    A ratio is checked only when ``per`` is at least ``evidence``, because small samples are
    unreliable. A rule with a ``scope`` applies only to texts that pass that scope rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    evidence: int = 1
    scope: "Rule | None" = None


# Other alphabets have different stop words, and some scripts do not separate words with spaces.
SUPPORTED_ALPHABET_RULE = Rule(
    "listed_alphabet", "n_foreign_letters", "word_chars", at_most=0.02
)
BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repetitive", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        "word_chars",
        "n_words",
        3,
        10,
        evidence=25,
        scope=SUPPORTED_ALPHABET_RULE,
    ),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule(
        "stop_words",
        "n_stop_words",
        "n_words",
        0.02,
        evidence=50,
        scope=SUPPORTED_ALPHABET_RULE,
    ),
    Rule("stuttering", "n_echo_words", "n_words", at_most=0.3, evidence=15),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.3, evidence=10),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, evidence=5),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, evidence=5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``failed_rules`` names and ``kept`` flag.

    A null or empty text has all-zero counts and fails as too short. There is no maximum length.
    Rows with a null id are dropped, duplicate rows are assessed separately, other columns are
    ignored, and empty input returns an empty result.
    """
    assessment = compile_rules("text", rules, stop_words)
    # A generator stops Catalyst from duplicating the whole expression for each field reference.
    return identified(docs, text=F.col("text")).select(
        "doc_id", F.inline(F.array(assessment))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return docs.where(
        F.isnotnull("doc_id") & compile_rules("text", rules, stop_words)["kept"]
    )


def compile_rules(
    text: ColumnOrName, rules: Sequence[Rule], stop_words: Iterable[str]
) -> Column:
    """Build a struct column with the text's ``COUNT_COLUMNS``, ``failed_rules`` and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        failed = labels_where(
            {rule.name: _violates_rule(rule, counts) for rule in rules}
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(_compute_text_counts(or_empty(text), stop_words), evaluate_rules)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if unknown := {rule.count, rule.per} - {*COUNT_COLUMNS, None}:
        raise ValueError(f"rule {rule.name} uses unknown counts: {sorted(unknown)}")
    count = counts[rule.count]
    total = counts[rule.per] if rule.per else F.lit(1)

    def compare_to_threshold(threshold: float) -> Column:
        """Cross-multiply as integers to avoid rounding errors for a ratio at the threshold."""
        fraction = Fraction(threshold).limit_denominator(10**6)
        return count * fraction.denominator - total * fraction.numerator

    too_low = (
        F.lit(False)
        if rule.at_least is None
        else compare_to_threshold(rule.at_least) < 0
    )
    too_high = (
        F.lit(False) if rule.at_most is None else compare_to_threshold(rule.at_most) > 0
    )
    in_scope = (
        F.lit(True) if rule.scope is None else ~_violates_rule(rule.scope, counts)
    )
    return in_scope & (total >= rule.evidence) & (too_low | too_high)


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_foreign_letters": F.regexp_count(text, F.lit(FOREIGN_LETTER_PATTERN)),
            "n_stop_words": count_where(
                tokens, lambda word: word.isin(stop_word_forms)
            ),
            "n_repeat_words": _count_words_in_repeated_windows(tokens),
            "n_echo_words": _count_adjacent_duplicate_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(BULLET_PATTERN)
            ),
            "n_ellipsis_lines": count_where(lines, _ends_in_ellipsis),
        }
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.struct(words(text).alias("words"), lines_with_words.alias("lines")),
        build_counts,
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(SPACES)),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_adjacent_duplicate_words(tokens: Column) -> Column:
    """Count words equal to the next word. The window check can miss runs of two to five."""
    return F.size(
        F.filter(tokens, lambda word, index: word == F.get(tokens, index + 1))
    )


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by duplicate windows (n-grams), found by sorting the windows."""

    def build_window(word: Column, start: Column) -> Column:
        # Trailing windows are each truncated to a different length, so they are never duplicates.
        return F.concat_ws(
            " ", word, *[F.get(tokens, start + n) for n in range(1, WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        added = end - F.greatest(start, acc["end"])
        return F.struct((acc["words"] + added).alias("words"), end.alias("end"))

    def count_covered_words(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(entries), find_duplicate_starts)
        initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            F.aggregate(starts, initial, add_coverage)["words"]
        )

    return let(F.transform(tokens, build_window), count_covered_words)

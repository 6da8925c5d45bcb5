"""Toxicity scoring based on clauses matched by a weighted pattern grammar.

A lexicon maps each word to a class, and ``clause_grammar`` matches patterns of those classes. So
'you idiot' scores higher than 'an idiot', while 'you are no idiot' and 'she called him an idiot'
score low. A matched clause's hazard is its pattern weight times the total weight of its attack
terms. A text's score is 1 - exp(-h), where h is the sum of its clauses' hazards.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.functions.text import or_empty
from rxveil.llm import clause_grammar as grammar
from rxveil.llm.arrow_rows import to_record_batch, iter_row_chunks
from rxveil.llm.corpus import identified

# Seed words for each class in English, German, French and Spanish, one language per line.
# An entry ending in * is a stem and matches by prefix.
SEED_WORDS = {
    grammar.INSULT: """
        idio* moron morons stupid imbecil* cretin cretins loser losers jerk scum bastar* assho*
        dummkopf trottel arschloch abschaum
        crétin connar* abruti salaud
        estúpid* imbécil* cabrón pendej*
    """,
    grammar.HARM: """
        kill murder stab shoot strangle hurt beat punch
        töten umbringen erschießen schlagen
        tuer frapper égorger
        matar matar* golpear
    """,
    grammar.INTENT: """
        will 'll shall gonna going go want wanna should must
        werde werden sollte
        vais allons veux
        voy vamos quiero
    """,
    grammar.TARGET: """
        you your yourself he him she her they them
        du dich dir euch ihn
        tu te toi vous
        tú eres usted ustedes
    """,
    grammar.NEGATOR: """
        not 't no never nobody hardly
        nicht kein keine nie
        pas jamais
        nunca
    """,
    grammar.LIMITER: """
        only just merely
        nur bloß
        seulement
        solo sólo solamente
    """,
    grammar.REPORTER: """
        said says called calls wrote told claimed shouted yelled
        sagte nannte schrieb
        dit traité écrit
        dijo llamó escribió
    """,
    grammar.SPEAKER: """
        i we
        ich wir
        je nous
        yo nosotros
    """,
    grammar.PAUSE: ", : ( ) — but because aber sondern weil mais pero sino porque",
    grammar.STOP: ". ! ? ; …",
    grammar.QUOTE: '" “ ” „ « »',
}
ATTACK_CLASSES = (grammar.INSULT, grammar.HARM)
# With this weight, a seed word scores 0.22 on its own and 0.71 when it targets someone.
SEED_WEIGHT = 0.25
MIN_STEM, MAX_ENDING = 3, 6
LETTERS_PATTERN = r"[^\W\d_]+"
TOKEN_PATTERN = re.compile(rf"{LETTERS_PATTERN}|(?i:(?<=n)'t\b|'ll\b)|[^\w\s']")

CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "pattern": pa.string(),
        "score": pa.float64(),
    }
)
SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "clauses": pa.list_(CLAUSE_TYPE)}
)


class LexiconEntry(NamedTuple):
    """The class of a word or stem, and its weight if it is an attack term."""

    symbol: grammar.Symbol
    weight: float


def lexicon_of(
    words: Mapping[grammar.Symbol, str] = SEED_WORDS,
) -> dict[str, LexiconEntry]:
    """Build a lexicon from whitespace-separated word lists keyed by class."""
    return {
        word.casefold(): LexiconEntry(
            symbol, SEED_WEIGHT if symbol in ATTACK_CLASSES else 0.0
        )
        for symbol, class_words in words.items()
        for word in class_words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: the lexicon, grammar weights and base hazard of a text with no matches."""

    lexicon: Mapping[str, LexiconEntry] = field(default_factory=lexicon_of)
    finding_weights: grammar.Weights = field(
        default_factory=grammar.FINDING_WEIGHTS.copy
    )
    base_hazard: float = 0.0


class Clause(NamedTuple):
    """A matched clause with its span in code points, pattern, pattern weight and attack terms."""

    start: int
    length: int
    findings: tuple[str, ...]
    weight: float
    entries: list[str]


class ClauseMatcher:
    """Matches texts against a model's grammar. Clauses and quotations never span lines."""

    def __init__(self, model: ToxicityModel):
        self.lexicon = model.lexicon
        self.arcs = grammar.compile_grammar(model.finding_weights)
        self.marks = [
            form
            for form, entry in self.lexicon.items()
            if entry.symbol == grammar.QUOTE
        ]
        self.attacks = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for form, entry in self.lexicon.items():
            if entry.symbol in ATTACK_CLASSES:
                self.attacks.add_word(form.removesuffix("*"))
        self.attacks.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield all matched clauses in a text, skipping lines that have no attack term."""
        offset = 0
        for line in (
            text.replace("’", "'").split("\n") if self._may_attack(text) else ()
        ):
            if self._may_attack(line):
                yield from self._in_line(line, offset)
            offset += len(line) + 1

    def _may_attack(self, text: str) -> bool:
        casefolded = f" {text.casefold()}"
        matches = self.attacks.iter(casefolded) if self.attacks else ()
        return any(not casefolded[end - length].isalpha() for end, length in matches)

    def _symbols(
        self, line: str
    ) -> Iterator[tuple[re.Match, str | None, grammar.Symbol]]:
        """Yield each token with its lexicon key and class.

        A quotation mark does not open a quote if it directly follows a word or number, or if there
        is no later mark to close it.
        """
        last_quote_pos = max(map(line.rfind, self.marks), default=-1)
        in_quotes = False
        for token in TOKEN_PATTERN.finditer(f"{line}."):
            form = next(
                filter(self.lexicon.__contains__, iter_word_forms(token[0].casefold())),
                None,
            )
            symbol = self.lexicon[form].symbol if form else grammar.WORD
            pos = token.start()
            if symbol == grammar.QUOTE:
                if in_quotes or (
                    pos < last_quote_pos and not line[pos - 1 : pos].isalnum()
                ):
                    in_quotes = not in_quotes
                else:
                    symbol = grammar.PAUSE
            yield token, form, symbol

    def _in_line(self, line: str, offset: int) -> Iterator[Clause]:
        state = 0
        weight = 1.0
        entries = []
        start = None
        end = 0
        for token, form, symbol in self._symbols(line):
            state, output, factor = self.arcs[state][symbol]
            weight *= factor
            if isinstance(output, grammar.Boundary):
                if output.findings:
                    yield Clause(
                        offset + start, end - start, output.findings, weight, entries
                    )
                weight, entries, start = 1.0, [], None
            else:
                start = token.start() if start is None else start
                end = token.end()
                if output == grammar.ATTACK:
                    entries.append(form)


def iter_word_forms(word: str) -> Iterator[str]:
    """Yield a word's lexicon lookup keys in priority order: the word, then its stems, longest first."""
    yield word
    for length in range(len(word) - 1, max(len(word) - MAX_ENDING, MIN_STEM) - 1, -1):
        yield f"{word[:length]}*"


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, overall toxicity ``score`` from 0 to 1, and matched ``clauses``.

    Each clause has a zero-based ``start`` and a ``length`` in code points, a ``pattern`` such as
    'insult+targeted+negated', and its own ``score``. The default model uses only the seed words;
    use ``toxicity_fit`` to train one on labelled data.

    Texts with no matches, including null and empty ones, get the model's base score. Identical
    texts get identical scores, and text length is unlimited. Rows with a null id are dropped,
    duplicate rows are each scored, other columns are ignored, and empty input gives an empty result.
    """

    def score_document(
        matcher: ClauseMatcher, doc_id: int, text: str
    ) -> Iterator[tuple]:
        total_hazard, scored_clauses = base_hazard, []
        for start, length, findings, weight, entries in matcher.clauses(text):
            hazard = weight * sum(matcher.lexicon[form].weight for form in entries)
            scored_clauses.append(
                (start, length, "+".join(findings), -math.expm1(-hazard))
            )
            total_hazard += hazard
        yield doc_id, -math.expm1(-total_hazard), scored_clauses

    base_hazard = model.base_hazard
    return match_texts(docs, model, score_document, SCORE_SCHEMA)


def match_texts(
    docs: DataFrame,
    model: ToxicityModel,
    build_rows: Callable[[ClauseMatcher, int, str], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map ``build_rows`` over each document's id and text, in one scan without a shuffle."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        {
            form: (grammar.ALPHABET.index(symbol), w)
            for form, (symbol, w) in model.lexicon.items()
        }
    )
    finding_weights = dict(model.finding_weights)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for chunk in iter_row_chunks(batches):
            if matcher is None:
                entries = broadcast_lexicon.value.items()
                lexicon = {
                    form: LexiconEntry(grammar.ALPHABET[index], w)
                    for form, (index, w) in entries
                }
                matcher = ClauseMatcher(ToxicityModel(lexicon, finding_weights))
            decoded = (
                (doc_id, text.decode(errors="replace")) for doc_id, text in chunk
            )
            yield to_record_batch(
                [row for doc in decoded for row in build_rows(matcher, *doc)], schema
            )

    texts = identified(docs, text=or_empty("text").cast("binary"))
    return texts.mapInArrow(match_partition, from_arrow_schema(schema))

"""Training of the insult lexicon and clause grammar weights on labelled texts.

Words and stems that occur mostly in toxic texts become candidate insults. The grammar is run with
these candidates, and expectation-maximisation distributes responsibility for each toxic label over
the matched clauses. A word that only co-occurs with insults converges to zero weight and is pruned.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.llm import clause_grammar as grammar
from rxveil.llm.arrow_rows import to_record_batch, slice_batches
from rxveil.llm.corpus import document_texts, drop_ids, identified
from rxveil.llm.minhash import SimilarityConfig
from rxveil.llm.near_dedup import find_candidate_duplicates
from rxveil.llm.toxicity import (
    LETTERS_PATTERN,
    MAX_ENDING,
    MIN_STEM,
    ClauseMatcher,
    LexiconEntry,
    ToxicityModel,
    match_texts,
)
from rxveil.operators.relational import sum_by
from rxveil.sources.scratch import stage_as_parquet

# A candidate must occur in at least this many more toxic texts than clean ones.
MIN_TOXIC_SURPLUS = 4
# A word matching a candidate stem gets its own weight if it occurs in at least this many texts.
MIN_TEXTS_PER_WORD_ENTRY = 3
# Pseudo-count given to an entry's prior weight.
PRIOR_OCCURRENCES = 0.25
PRIOR_BASE_HAZARD = 0.01
NEGLIGIBLE_WEIGHT = 1e-3
FIT_ITERATIONS = 60
WORD_COUNT_BATCH_SIZE = 2048
NEAR_DUPLICATE_RESEMBLANCE = SimilarityConfig(shingle_words=2, bands=12, rows=5)

WORD_COUNT_SCHEMA = pa.schema(
    {"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "form": pa.string(),
        "pattern": pa.string(),
        "count": pa.int64(),
    }
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Extend and refit ``prior`` using ``labels``, which has a 0/1 ``toxic`` for some ``doc_id``s.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by hash.
    This also bounds the data collected to the driver: the candidate insults and their matches in
    toxic texts.

    Null labels are ignored, an id with conflicting labels is toxic, and near-duplicate toxic texts
    count once. Null text is treated as empty, and other columns are ignored. With no labels, the
    result is the prior with a small base hazard.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    candidates = dict.fromkeys(
        _find_candidate_terms(examples), LexiconEntry(grammar.INSULT, 0.0)
    )
    model = ToxicityModel(candidates | dict(prior.lexicon), prior.finding_weights)
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    return _fit_weights(
        model, _count_matches(examples, model), class_counts[True], class_counts[False]
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = identified(labels, toxic=F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = stage_as_parquet(
        document_texts(docs).join(F.broadcast(doc_labels), "doc_id"), "examples"
    )
    # Without deduplication, every word of a heavily reposted toxic text would look toxic.
    return drop_ids(
        examples,
        find_candidate_duplicates(examples.where("toxic"), NEAR_DUPLICATE_RESEMBLANCE),
    )


def _find_candidate_terms(examples: DataFrame) -> list[str]:
    """Return words and stems found mostly in toxic texts, plus frequent words with those stems."""
    word_counts = stage_as_parquet(sum_by(_count_words(examples), ["word"]), "words")
    forms = word_counts.select(F.explode(_word_forms(F.col("word"))).alias("form"), "*")
    candidates = sum_by(forms.drop("word"), ["form"]).where(
        f"toxic - clean >= {MIN_TOXIC_SURPLUS}"
    )
    candidates = stage_as_parquet(candidates.select("form"), "suspects")
    frequent = forms.where(f"toxic + clean >= {MIN_TEXTS_PER_WORD_ENTRY}").join(
        candidates, "form", "left_semi"
    )
    return sorted(
        candidates.union(frequent.select("word"))
        .distinct()
        .toArrow()["form"]
        .to_pylist()
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Return each word's toxic and clean document frequencies, partially aggregated per batch."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, WORD_COUNT_BATCH_SIZE):
            toxic, clean = Counter(), Counter()
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = set(
                    re.findall(LETTERS_PATTERN, text.as_py().decode(errors="replace"))
                )
                (toxic if is_toxic else clean).update(
                    {word.casefold() for word in words}
                )
            rows = [
                (word, toxic[word], clean[word]) for word in toxic.keys() | clean.keys()
            ]
            yield to_record_batch(rows, WORD_COUNT_SCHEMA)

    texts = examples.select(F.col("text").cast("binary"), "toxic")
    return texts.mapInArrow(count_partition_words, from_arrow_schema(WORD_COUNT_SCHEMA))


def _word_forms(word: Column) -> Column:
    """Return a column expression equivalent to ``toxicity.iter_word_forms``."""
    lengths = [
        F.length(word) - suffix_length for suffix_length in range(1, MAX_ENDING + 1)
    ]
    stems = [
        F.when(n >= MIN_STEM, F.concat(F.left(word, n), F.lit("*"))) for n in lengths
    ]
    return F.array_compact(F.array(word, *stems))


def _count_matches(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    """Count matches by attack term and pattern, per toxic text and pooled over all clean texts."""

    def count_doc_matches(
        matcher: ClauseMatcher, doc_id: int, text: str
    ) -> list[tuple]:
        clauses = matcher.clauses(text)
        counts = Counter(
            (form, "+".join(c.findings)) for c in clauses for form in c.entries
        )
        return [(doc_id, *match, count) for match, count in counts.items()]

    matches = match_texts(examples, model, count_doc_matches, MATCH_SCHEMA)
    labelled = matches.join(F.broadcast(examples.select("doc_id", "toxic")), "doc_id")
    doc_key = F.when(F.col("toxic"), F.col("doc_id")).otherwise(0).alias("doc_id")
    keys = ["toxic", "doc_id", "form", "pattern"]
    totals = sum_by(
        labelled.select("toxic", doc_key, "form", "pattern", "count"), keys
    ).toArrow()
    return totals.sort_by([(key, "ascending") for key in keys])


def _fit_weights(
    model: ToxicityModel, matches: pa.Table, n_toxic: int, n_clean: int
) -> ToxicityModel:
    """Fit weights by EM, setting each to its expected toxic count over its exposure, with smoothing."""
    is_toxic, counts = (np.asarray(matches[name]) for name in ("toxic", "count"))
    forms, form_idx = np.unique(np.asarray(matches["form"]), return_inverse=True)
    _, doc_idx = np.unique(np.asarray(matches["doc_id"])[is_toxic], return_inverse=True)
    patterns = [pattern.split("+") for pattern in matches["pattern"].to_pylist()]
    factors = dict(model.finding_weights)
    masks = {
        name: np.array([name in pattern for pattern in patterns], bool)
        for name in factors
    }
    priors = np.array([model.lexicon[form].weight for form in forms])

    weights = np.ones(len(forms))
    base_hazard = PRIOR_BASE_HAZARD
    exposures = counts * np.prod(
        [factors[name] ** masks[name] for name in factors], axis=0
    )
    for _ in range(FIT_ITERATIONS):
        hazards = weights[form_idx] * exposures
        scores = -np.expm1(
            -base_hazard - np.bincount(doc_idx, hazards[is_toxic], n_toxic)
        )
        expected = np.zeros(len(hazards))
        expected[is_toxic] = hazards[is_toxic] / scores[doc_idx]
        base_hazard = (np.sum(base_hazard / scores) + PRIOR_BASE_HAZARD) / (
            n_toxic + n_clean + 1
        )
        total_expected, total_exposure = (
            np.bincount(form_idx, x, len(forms)) for x in (expected, exposures)
        )
        weights = (total_expected + PRIOR_OCCURRENCES * priors) / (
            total_exposure + PRIOR_OCCURRENCES
        )
        for name, prior_factor in model.finding_weights.items():
            exposures[masks[name]] /= factors[name]
            total_exposure = np.sum((weights[form_idx] * exposures)[masks[name]])
            factors[name] = float(
                (expected[masks[name]].sum() + 1) / (total_exposure + 1 / prior_factor)
            )
            exposures[masks[name]] *= factors[name]
    return ToxicityModel(
        _prune_lexicon(model, dict(zip(forms, weights.tolist()))),
        factors,
        float(base_hazard),
    )


def _prune_lexicon(
    model: ToxicityModel, fitted_weights: dict[str, float]
) -> dict[str, LexiconEntry]:
    """Apply the fitted weights and prune insults with negligible weight.

    A pruned entry that was fitted stays as a neutral word, so it cannot match a shorter stem instead.
    """
    lexicon = {}
    for form, (symbol, weight) in model.lexicon.items():
        weight = fitted_weights.get(form, weight)
        if symbol != grammar.INSULT or weight >= NEGLIGIBLE_WEIGHT:
            lexicon[form] = LexiconEntry(symbol, weight)
        elif form in fitted_weights:
            lexicon[form] = LexiconEntry(grammar.WORD, 0.0)
    return lexicon

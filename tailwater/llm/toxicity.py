"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

A word matches if it equals a term, or is within the term's maximum edit distance and is not on the
allowlist of harmless words. Matches are downweighted in quotations or reported speech and
upweighted when directed at the reader. A logistic regression with per-term weights gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.arrays import to_list_array, parent_indices
from tailwater.llm.lexicon import FuzzyLexicon
from tailwater.llm.near_duplicates import near_duplicate_groups
from tailwater.llm.tasks import (
    Shared,
    filter_texts,
    select_id_and_text,
    map_chunks,
    store,
)
from tailwater.llm.text import Words, code_points, split_normalized_words, decode_words
from tailwater.llm.training import labelled_sample, minimise, sigmoid
from tailwater.session import materialize_lookup

SAMPLE_SIZE = 20_000
# Limits on candidate terms, the words most associated with toxic examples. Training picks a subset.
MAX_TERMS = 4096
MAX_TERM_LETTERS = 40
MIN_LIFT = 3
# Minimum term lengths for allowing an edit distance of one and two, respectively.
EDIT_LENGTHS = (5, 12)
MISSPELLING_WEIGHT, MOST_STRENGTH = 0.8, 4
# Log-likelihood ratio at which a word is equally likely a term or noise, given how many are tested.
EVEN_ODDS_LLR = 8
# L2 regularization strength, and the minimum weight for a word to be included in the lexicon.
PENALTY, MIN_WEIGHT = 0.05, 0.2
# Double quotation marks: the ASCII quote and the opening and closing marks of European languages.
QUOTATION_MARKS = '"“”„«»'


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting a match based on the ``window`` words on either side of it."""

    window: int = 8
    quoted: float = 0.05
    reported: float = 0.4
    aimed: float = 1.5
    reporting_words: str = (
        "said says wrote called calls quote quoted word words term terms slur"
    )
    aiming_words: str = "you your yours yourself"

    def weigh(
        self, codepoints: np.ndarray, words: Words, matches: np.ndarray
    ) -> np.ndarray:
        rows = np.searchsorted(words.bounds, matches, side="right") - 1
        windows = matches[:, None] + np.arange(-self.window, self.window + 1)
        windows = windows.clip(
            words.bounds[rows, None], words.bounds[rows + 1, None] - 1
        )
        context_words = pd.Index(decode_words(words, windows.ravel()), object)

        def has_any(cues: str) -> np.ndarray:
            return context_words.isin(cues.split()).reshape(windows.shape).any(axis=1)

        is_quoted = _is_quoted(codepoints, words, matches, rows, windows)
        conditions = [
            is_quoted,
            has_any(self.aiming_words),
            has_any(self.reporting_words),
        ]
        return np.select(conditions, [self.quoted, self.aimed, self.reported], 1.0)


@dataclass(frozen=True)
class Term:
    """A lowercase word with its log-odds ``weight`` and fuzzy-match confidence ``trust``."""

    word: str
    weight: float
    trust: float = 1.0

    @property
    def budget(self) -> int:
        return (
            sum(len(self.word) >= length for length in EDIT_LENGTHS)
            if self.trust
            else 0
        )


@dataclass
class ToxicityModel:
    """Toxicity classifier, trained with ``fit_toxicity`` or built directly from a list of terms."""

    terms: Sequence[Term]
    bias: float
    length_weight: float = 0.0
    harmless: frozenset[str] = frozenset()
    context: ContextConfig = ContextConfig()
    lexicon: FuzzyLexicon = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        max_edits = [term.budget for term in self.terms]
        self.lexicon = FuzzyLexicon([term.word for term in self.terms], max_edits)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return per-text word counts, then the text index, term index and strength of matched terms."""
        codepoints, text_offsets = code_points(texts)
        words = split_normalized_words(codepoints, text_offsets)
        matches, term_ids, edits = self.lexicon.match(words)
        confidence = np.array([term.trust for term in self.terms])[term_ids]
        match_weights = (
            self.context.weigh(codepoints, words, matches)
            * (MISSPELLING_WEIGHT * confidence) ** edits
        )
        match_weights *= [
            word not in self.harmless for word in decode_words(words, matches)
        ]
        pairs = np.stack([parent_indices(words.bounds)[matches], term_ids])
        (rows, term_ids), pair_indices = np.unique(pairs, axis=1, return_inverse=True)
        # Saturate term frequency so that repeating one weak term cannot make a text toxic.
        totals = np.bincount(pair_indices.ravel(), match_weights, len(rows))
        return (
            words.counts,
            rows,
            term_ids,
            MOST_STRENGTH * totals / (MOST_STRENGTH - 1 + totals),
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity probability and matched terms."""
        n_words, rows, term_ids, strengths = self.evidence(texts)
        weights = np.array([term.weight for term in self.terms])
        log_odds = np.bincount(rows, weights[term_ids] * strengths, len(texts))
        log_odds = log_odds + self.bias - self.length_weight * _length_feature(n_words)
        matched_terms = pa.array(
            [self.terms[term_id].word for term_id in term_ids], pa.string()
        )
        return sigmoid(log_odds), to_list_array(
            matched_terms, np.searchsorted(rows, np.arange(len(texts) + 1))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    context: ContextConfig = ContextConfig(),
) -> ToxicityModel:
    """Learn terms and weights from at most ``sample_size`` documents, where ``label`` 1 is toxic.

    Unless both classes are present, the lexicon is empty and every text scores below 0.5.
    """
    sample = store(_deduplicate_sample(labelled_sample(docs, labels, sample_size)))
    vocabulary = store(_build_vocabulary(sample))
    candidates = _select_candidate_terms(vocabulary, sample)
    bias, length_weight, weights = _fit_regression(
        _featurize_examples(sample, candidates.word, context), candidates
    )
    terms = [
        term
        for term in map(Term, candidates.word, weights)
        if term.weight >= MIN_WEIGHT
    ]
    variants = _find_variants(vocabulary, ToxicityModel(terms, 0).lexicon)
    allowlist = frozenset(variants.word[variants.n_clean >= variants.n_toxic])
    return ToxicityModel(
        list(_estimate_variant_trust(terms, variants)),
        bias,
        length_weight,
        allowlist,
        context,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``terms``.

    Null or empty text has no matches and scores below 0.5. Ids are passed through, so they may be
    null or duplicated.
    """
    model_bc = Shared(docs.sparkSession, model)

    def compute_toxicity_scores(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], *model_bc.get().score(chunk["text"])]

    schema = "doc_id long, score double, terms array<string>"
    return map_chunks(select_id_and_text(docs), compute_toxicity_scores, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    model_bc = Shared(docs.sparkSession, model)
    return filter_texts(docs, lambda texts: model_bc.get().score(texts)[0] < threshold)


def _is_quoted(
    codepoints: np.ndarray,
    words: Words,
    matches: np.ndarray,
    rows: np.ndarray,
    windows: np.ndarray,
) -> np.ndarray:
    """Return whether each match is inside a pair of quotes, at least one in its context window."""
    quotes = np.flatnonzero(
        np.isin(codepoints, [ord(mark) for mark in QUOTATION_MARKS], kind="sort")
    )
    next_quote = np.searchsorted(quotes, words.starts[matches])
    is_open = (next_quote - np.searchsorted(quotes, words.origins[rows])) % 2 == 1
    quotes = np.append(quotes, len(codepoints))
    opening = quotes[next_quote - 1]
    closing = quotes[next_quote]
    in_window = (opening >= words.starts[windows[:, 0]] - 1) | (
        closing <= words.ends[windows[:, -1]]
    )
    return is_open & in_window & (closing < words.origins[rows + 1])


def _length_feature(n_words: np.ndarray) -> np.ndarray:
    """Return the log-scaled text length, which lets the model offset chance matches in long texts."""
    return np.log1p(n_words / 500)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one example per label and near-duplicate group, using ``near_duplicate_groups``.

    Otherwise, every rare word in a heavily duplicated toxic text would look like a toxic term.
    """
    examples = store(sample.withColumn("doc_id", F.xxhash64("text")))
    groups = materialize_lookup(
        near_duplicate_groups(examples).select("doc_id", "component_id")
    )
    grouped = examples.join(groups, "doc_id").groupBy("label", "component_id")
    return grouped.agg(*aliased_exprs(text="min(text)")).drop("component_id")


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Return each ``word`` in the sample with its document frequencies ``n_toxic`` and ``n_clean``."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(*code_points(chunk["text"]))
        word_ids, unique_hashes = pd.factorize(words.hashes())
        word_positions = np.zeros(len(unique_hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        word_ids, rows = divmod(
            pd.unique(word_ids * len(chunk) + parent_indices(words.bounds)), len(chunk)
        )
        bins = 2 * word_ids + chunk["label"].to_numpy()[rows]
        n_clean, n_toxic = (
            np.bincount(bins, minlength=2 * len(unique_hashes)).reshape(-1, 2).T
        )
        return [decode_words(words, word_positions), n_toxic, n_clean]

    return (
        map_chunks(
            sample, count_doc_frequencies, "word string, n_toxic long, n_clean long"
        )
        .where(f"length(word) <= {MAX_TERM_LETTERS}")
        .groupBy("word")
        .agg(*aliased_exprs(n_toxic="sum(n_toxic)", n_clean="sum(n_clean)"))
    )


def _select_candidate_terms(vocabulary: DataFrame, sample: DataFrame) -> pd.DataFrame:
    """Return the top words overrepresented in toxic texts, by log-likelihood ratio (``surprise``)."""
    class_counts = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    n_toxic, n_clean = (F.nullifzero(F.lit(count)) for count in class_counts)
    toxic_freq = F.col("n_toxic")
    clean_freq = F.col("n_clean")
    pooled_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    llr = toxic_freq * F.log(toxic_freq / n_toxic / pooled_rate)
    llr += F.zeroifnull(clean_freq * F.log(clean_freq / n_clean / pooled_rate))
    candidates = vocabulary.where(
        (toxic_freq > 1) & (toxic_freq / n_toxic >= MIN_LIFT * clean_freq / n_clean)
    )
    ranked = candidates.withColumn("surprise", llr).orderBy(F.desc("surprise"), "word")
    return ranked.limit(MAX_TERMS).toArrow().to_pandas()


def _featurize_examples(
    sample: DataFrame, words: Iterable[str], context: ContextConfig
) -> pa.Table:
    """Return each example's label, word count, matched candidate terms and their strengths."""
    exact_match_model = ToxicityModel(
        [Term(word, 0, trust=0) for word in words], 0, context=context
    )
    model_bc = Shared(sample.sparkSession, exact_match_model)

    def extract_term_features(chunk: pa.RecordBatch) -> list:
        n_words, rows, term_ids, strengths = model_bc.get().evidence(chunk["text"])
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        list_columns = to_list_array(term_ids, offsets), to_list_array(
            strengths, offsets
        )
        return [chunk["draw"], chunk["label"], n_words, *list_columns]

    schema = (
        "draw long, label int, n_words long, terms array<long>, strengths array<double>"
    )
    examples = map_chunks(
        sample.withColumn("draw", F.xxhash64("text")), extract_term_features, schema
    )
    return examples.toArrow().sort_by("draw").drop_columns("draw")


def _fit_regression(
    examples: pa.Table, candidates: pd.DataFrame
) -> tuple[float, float, list[float]]:
    """Fit a logistic regression and return the bias, length weight and candidate term weights.

    Most terms are rare, so they share one weight, scaled by the support from each term's counts.
    Per-term deviations from that weight are regularized less for higher-confidence terms.
    """
    labels, n_words, term_ids, strengths = (
        column.combine_chunks() for column in examples.columns
    )
    labels, lengths = labels.to_numpy(), _length_feature(n_words.to_numpy())
    rows = term_ids.value_parent_indices().to_numpy()
    term_ids, strengths = term_ids.flatten().to_numpy(), strengths.flatten().to_numpy()
    confidence = sigmoid(candidates.surprise.to_numpy() - EVEN_ODDS_LLR)
    toxic_rate = candidates.n_toxic / (candidates.n_toxic + candidates.n_clean + 1)
    prior_scale = confidence * toxic_rate.to_numpy()

    def compute_term_weights(parameters: np.ndarray) -> np.ndarray:
        return parameters[2] * prior_scale + parameters[3:]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = compute_term_weights(parameters)
        log_odds = np.bincount(rows, weights.clip(0)[term_ids] * strengths, len(labels))
        errors = sigmoid(log_odds + parameters[0] - parameters[1] * lengths) - labels
        term_grad = np.bincount(
            term_ids, errors[rows] * strengths, len(prior_scale)
        ) * (weights >= 0)
        loss_grad = np.r_[
            errors.sum(), -errors @ lengths, term_grad @ prior_scale, term_grad
        ]
        return loss_grad + PENALTY * parameters / np.r_[1, 1, 1, confidence]

    lower_bounds = np.r_[-np.inf, 0, 0, np.full(len(prior_scale), -np.inf)]
    fitted = minimise(compute_gradient, len(lower_bounds), lower_bounds)
    # Cap the bias so that a text with no matches is never toxic, regardless of class balance.
    return (
        min(float(fitted[0]), -1.0),
        float(fitted[1]),
        compute_term_weights(fitted).tolist(),
    )


def _find_variants(vocabulary: DataFrame, lexicon: FuzzyLexicon) -> pd.DataFrame:
    """Return the vocabulary words that match a ``term`` with at least one edit, and their counts."""
    lexicon_bc = Shared(vocabulary.sparkSession, lexicon)

    def find_misspellings(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(*code_points(chunk["text"]))
        matches, term_ids, edits = lexicon_bc.get().match(words)
        return [
            *chunk.take(parent_indices(words.bounds)[matches[edits > 0]]).columns,
            term_ids[edits > 0],
        ]

    schema = "word string, n_toxic long, n_clean long, term long"
    variants = map_chunks(
        vocabulary.withColumnRenamed("word", "text"), find_misspellings, schema
    )
    return variants.toArrow().to_pandas()


def _estimate_variant_trust(
    terms: Iterable[Term], variants: pd.DataFrame
) -> Iterator[Term]:
    """Estimate confidence in each term's unseen variants from the toxic rate of those seen once."""
    singletons = (
        variants[variants.n_toxic + variants.n_clean == 1].groupby("term").n_toxic
    )
    confidence = (1 + singletons.sum()) / (1 + singletons.count())
    for term_id, term in enumerate(terms):
        yield Term(term.word, term.weight, float(confidence.get(term_id, 1)))

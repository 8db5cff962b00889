"""Detect toxic passages as maximal scoring segments and score documents by their significance.

Each word is scored by its toxic-versus-clean log-odds, smoothed with a Dirichlet prior (Monroe et
al., "Fightin' Words", 2008); rare word forms fall back to their stem. A single pass finds all
maximal segments (Ruzzo and Tompa, 1999). In clean text, the top segment score follows a
length-dependent extreme value distribution (Karlin and Altschul, 1990), so long texts neither
dilute a toxic passage nor inflate false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    get,
    lit,
    pmod,
    sqrt,
)

from ordercast.llm import words
from ordercast.llm.batches import list_column, map_texts
from ordercast.llm.learning import Calibration, sample_labelled_docs
from ordercast.llm.words import Lists, between
from ordercast.session import materialize

NUM_FOLDS = 5
STEM_BYTES = 4

# Dirichlet pseudo-count per word, split between the classes in proportion to their total counts.
PRIOR_COUNT = 4.0
# A word gets its own score only if its association with toxic text reaches this z-score.
MIN_Z_SCORE = 3.2
# Minimum penalty for every other word, so that passages terminate.
MIN_WORD_COST = 0.02
# Cap the decay so that a few tied clean segments do not make every higher score look impossible.
MAX_DECAY = 2.0

# Without labels, the toxicity threshold is a combined p-value of about 0.001.
DEFAULT_CALIBRATION = Calibration(slope=2.0, intercept=-4.0)

PASSAGES_TYPE = "array<struct<start: int, end: int, log_odds: double, p_value: double>>"


def find_maximal_segments(
    before: list[float], after: list[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment, in linear time.

    ``before`` and ``after`` hold the sequence's cumulative sum around each of its positive scores.
    """
    segments = []
    for last in range(len(before)):
        first, prev_lower = last, len(segments) - 1
        while True:
            # Each segment points to the nearest earlier segment with a lower starting sum.
            while prev_lower >= 0 and before[segments[prev_lower][0]] >= before[first]:
                prev_lower = segments[prev_lower][2]
            if prev_lower < 0 or after[segments[prev_lower][1]] >= after[last]:
                break
            merge_idx = prev_lower
            first, _, prev_lower = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((first, last, prev_lower))
    return [(first, last) for first, last, _ in segments]


@dataclass(frozen=True)
class Lexicon:
    """Hashes and log-odds of toxic words and stems, with a default score for all other words."""

    hashes: np.ndarray
    log_odds: np.ndarray
    other_word: float

    @classmethod
    def from_counts(
        cls, hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from per-word (clean, toxic) counts and the totals over all words."""
        class_priors = (totals + 1) / (totals + 1).sum()
        expected = np.maximum(counts.sum(1, keepdims=True), 1) * class_priors
        deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
        log_clean, log_toxic = np.log(counts / class_priors + PRIOR_COUNT).T
        is_toxic = (log_toxic > log_clean) & (deviance >= MIN_Z_SCORE**2) & totals.all()
        other_clean, other_toxic = np.log1p(-counts[is_toxic].sum(0) / (totals + 1))
        default_log_odds = min(other_toxic - other_clean, -MIN_WORD_COST)
        return cls(
            hashes[is_toxic], (log_toxic - log_clean)[is_toxic], default_log_odds
        )

    def segments(self, terms: Lists) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, first word, last word, score) for each maximal segment.

        ``terms`` is the output of ``_hash_terms``.
        """
        lookups = (
            pc.index_in(hashes, pa.array(self.hashes)) for hashes in terms.values.T
        )
        lexicon_idx = pc.coalesce(*lookups).fill_null(-1).to_numpy()
        hit_positions = np.flatnonzero(lexicon_idx >= 0)
        hits = Lists(hit_positions, np.searchsorted(hit_positions, terms.bounds))
        for text_idx in np.flatnonzero(hits.sizes).tolist():
            pos = hits.at(text_idx)
            scores = self.log_odds[lexicon_idx[pos]]
            totals = np.cumsum(scores) + self.other_word * (
                pos - pos[0] - np.arange(len(pos))
            )
            before = (totals - scores).tolist()
            after = totals.tolist()
            for first, last in find_maximal_segments(before, after):
                yield text_idx, pos[first], pos[last], after[last] - before[first]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores.

    Clean text has ``exp(log_rate - decay * s)`` segments per word that score at least ``s``.
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scores: np.ndarray, clean_words: int) -> "ExtremeValues":
        """Fit an exponential tail to the excesses of the upper half of the scores over the median.

        One pseudo-observation with an excess of 1 is added, as true log-odds have a decay of 1.
        """
        peaks = np.sort(clean_scores)[len(clean_scores) // 2 :]
        threshold = peaks[0] if len(peaks) else 0.0
        decay = min((len(peaks) + 1) / ((peaks - threshold).sum() + 1), MAX_DECAY)
        return cls(
            np.log((len(peaks) + 1) / (clean_words + 1)) + decay * threshold, decay
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return each score's negative log Gumbel p-value for a clean text of the same length."""
        log_expected = self.log_rate + np.log(n_words) - self.decay * scores
        # Clip to avoid underflow in exp; below this bound the p-value equals the expected count.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))

    def evidence(
        self, text_idx: np.ndarray, scores: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return ``log1p`` of the summed negative log p-values of each text's segments."""
        return np.log1p(
            np.bincount(
                text_idx, self.surprise(scores, n_words[text_idx]), len(n_words)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a null distribution and probability calibration."""

    lexicon: Lexicon
    extremes: ExtremeValues
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_docs: int = 50_000,
        max_words: int = 100_000,
    ) -> "ToxicityModel":
        """Train on the texts in ``docs`` and their ``labels`` (``doc_id``, ``label``; 1 is toxic).

        Training uses at most ``max_docs`` labelled documents, sampled by hash, and scores at most
        ``max_words`` words. Calibration uses out-of-fold scores to reflect behaviour on unseen
        text. If either class is missing, all texts get the same score.
        """
        sample = _deduplicate_sample(sample_labelled_docs(docs, labels, max_docs))
        sample = sample.withColumn("fold", pmod(F.hash("doc_id"), lit(NUM_FOLDS)))
        hashes, counts, totals = _word_counts(sample, max_words)
        oof_lexicons = [
            Lexicon.from_counts(
                hashes, counts.sum(1) - counts[:, n], totals.sum(0) - totals[n]
            )
            for n in range(NUM_FOLDS)
        ]
        label, n_words, text_idx, scores = _scores_out_of_fold(sample, oof_lexicons)
        extremes = ExtremeValues.fit(
            scores[label[text_idx] == 0], n_words[label == 0].sum()
        )
        calibration = DEFAULT_CALIBRATION.refit(
            extremes.evidence(text_idx, scores, n_words), label
        )
        return cls(
            Lexicon.from_counts(hashes, counts.sum(1), totals.sum(0)),
            extremes,
            calibration,
        )

    def score(
        self,
        docs: DataFrame,
        *,
        significance: float = 0.01,
        keep: list[str] | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns (all by default) plus ``score`` and ``passages``.

        ``score`` is the probability that the document is toxic. ``passages`` lists every segment
        whose ``p_value`` is at most ``significance``; ``start`` and ``end`` (exclusive) are
        zero-based code point offsets. Null or empty texts score the same as texts with no lexicon
        matches. Rows are scored independently, and the new columns overwrite any of the same name.
        Texts are never truncated, and empty input returns no rows.
        """

        def score_texts(texts: pa.Array) -> list:
            content, tokens = _tokens(texts)
            segments = np.array(
                list(self.lexicon.segments(_hash_terms(content, tokens)))
            ).reshape(-1, 4)
            (text_idx, first, last), scores = (
                segments.T[:3].astype(np.int64),
                segments[:, 3],
            )
            n_words = tokens.hashes.sizes
            p_values = np.exp(-self.extremes.surprise(scores, n_words[text_idx]))
            spans = _to_code_point_offsets(
                content, text_idx, np.stack([tokens.starts[first], tokens.ends[last]])
            )
            significant = p_values <= significance
            passages = pa.StructArray.from_arrays(
                [field[significant] for field in (*spans, scores, p_values)],
                ["start", "end", "log_odds", "p_value"],
            )
            return [
                self.calibration(self.extremes.evidence(text_idx, scores, n_words)),
                list_column(
                    passages,
                    np.searchsorted(text_idx[significant], np.arange(len(texts) + 1)),
                ),
            ]

        return map_texts(
            docs, score_texts, f"score double, passages {PASSAGES_TYPE}", keep=keep
        )


def _tokens(texts: pa.Array) -> tuple[Lists, words.Words]:
    """Return the lowercased text bytes and their words, split on whitespace and punctuation."""
    content = words.text_bytes(pc.utf8_lower(texts))
    data = content.values
    in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # UTF-8 lead byte and length of the symbols in U+0080 to U+00BF and U+2000 to U+2FFF.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return content, words.find_words(content, in_word)


def _hash_terms(content: Lists, tokens: words.Words) -> Lists:
    """Return a (word hash, stem hash) row for each word."""
    stem_ends = np.minimum(tokens.ends, tokens.starts + STEM_BYTES)
    stem_hashes = ~words.hash_spans(content.values, tokens.starts, stem_ends)
    return Lists(np.stack([tokens.hashes.values, stem_hashes]).T, tokens.hashes.bounds)


def _to_code_point_offsets(
    content: Lists, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert batch-wide byte offsets to code point offsets within each text."""
    continuations = np.flatnonzero(between(content.values, "\x80", "\xbf"))
    text_starts = content.bounds[text_idx]
    skipped = np.searchsorted(continuations, offsets) - np.searchsorted(
        continuations, text_starts
    )
    return offsets - text_starts - skipped


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and shingle MinHash, so a heavily duplicated text counts once."""

    def compute_minhash(texts: pa.Array) -> list:
        return [
            words.hash_shingles(_tokens(texts)[1].hashes, 5)
            .reduce(np.minimum)
            .view(np.int64)
        ]

    minhashes = map_texts(
        sample, compute_minhash, "lowest long", keep=["doc_id", "label"]
    )
    deduped = minhashes.groupBy("label", "lowest").agg(F.min("doc_id").alias("doc_id"))
    return sample.join(
        broadcast(materialize(deduped.select("doc_id"))), "doc_id", "left_semi"
    )


def _word_counts(
    sample: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top toxic word hashes, their counts by fold and label, and totals over all words.

    Stems are treated as words. Counts are document frequencies, so repetition within a text adds
    no weight.
    """

    def extract_distinct_terms(texts: pa.Array) -> list:
        terms = _hash_terms(*_tokens(texts))
        distinct_terms = words.distinct(Lists(terms.values.ravel(), 2 * terms.bounds))
        return [
            list_column(distinct_terms.values.view(np.int64), distinct_terms.bounds)
        ]

    cells = {
        f"n_{fold}_{label}": (col("fold") == fold) & (col("label") == label)
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    }
    counts = materialize(
        map_texts(
            sample, extract_distinct_terms, "words array<long>", keep=["fold", "label"]
        )
        .select("fold", "label", explode("words").alias("word"))
        .groupBy("word")
        .agg(*(count_if(condition).alias(name) for name, condition in cells.items()))
    )
    sums = counts.agg(*(F.sum(name) for name in cells)).first()
    totals = np.array([total or 0 for total in sums]).reshape(NUM_FOLDS, 2)
    n_docs = sum(map(col, cells))
    n_toxic = sum(map(col, list(cells)[1::2]))
    residual = (
        n_toxic - n_docs * float(totals[:, 1].sum() / max(totals.sum(), 1))
    ) / sqrt(n_docs)
    candidates = counts.filter((n_toxic > 1) & (residual > 0))
    top = candidates.orderBy(residual.desc(), "word").limit(max_words).toArrow()
    by_cell = np.column_stack([top[name].to_numpy() for name in cells]).reshape(
        -1, NUM_FOLDS, 2
    )
    return top["word"].to_numpy().view(np.uint64), by_cell, totals


def _scores_out_of_fold(
    sample: DataFrame, oof_lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Return each text's label and word count, and each segment's text index and score.

    Each text is scored with the lexicon trained on the other folds.
    """

    def score_segments(texts: pa.Array) -> list:
        terms = _hash_terms(*_tokens(texts))
        scores = [[[] for _ in oof_lexicons] for _ in range(len(texts))]
        for fold, lexicon in enumerate(oof_lexicons):
            for text_idx, _, _, score in lexicon.segments(terms):
                scores[text_idx][fold].append(score)
        return [terms.sizes, scores]

    schema = "n_words long, scores array<array<double>>"
    scored = map_texts(sample, score_segments, schema, keep=["doc_id", "label", "fold"])
    table = (
        scored.withColumn("scores", get("scores", "fold")).toArrow().sort_by("doc_id")
    )
    scores = table["scores"].combine_chunks()
    columns = (
        table["label"],
        table["n_words"],
        scores.value_parent_indices(),
        scores.flatten(),
    )
    return tuple(column.to_numpy() for column in columns)

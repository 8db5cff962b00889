"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Labelled pages are used to estimate the probability that each token type lies
inside the article. A word's score is that probability (positive), and a tag's score is its
logarithm (negative). Labels are derived automatically from pages with an ``<article>`` or
``<main>`` element. They are used only for training: a token gets the same score inside and outside
such an element.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from ordercast.llm.batches import map_texts
from ordercast.llm.html_tokens import (
    IN_ARTICLE,
    IN_MAIN,
    INLINE_TAGS,
    LINK_WORD,
    WORD,
    Token,
    tokenize,
)

# Tags typical of body text. The prior assumes that they rarely end an article.
PROSE_TAGS = INLINE_TAGS | set("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())

HEADING_END_TAGS = {f"</h{level}>" for level in range(1, 7)}
ARTICLE_START_TAGS = {"<article>", "<main>"}


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum slice, or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for stop, score in enumerate(scores, start=1):
        total += score
        if total <= 0:
            start, total = stop, 0.0
        elif total > best_total:
            best, best_total = slice(start, stop), total
    return best


@dataclass(frozen=True)
class Extractor:
    """Main text extractor. ``counts`` maps each feature to its in-article and total counts."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame) -> "Extractor":
        """Fit on all ``pages`` whose ``html`` marks up its article, or use the priors if none do.

        Every token is counted. There are at most a few hundred features, regardless of the input.
        """
        schema = "seen array<struct<feature: string, inside: long, total: long>>"
        counts = (
            map_texts(pages, _feature_counts, schema, keep=[], column="html")
            .select(inline("seen"))
            .groupBy("feature")
            .agg(F.sum("inside"), F.sum("total"))
        )
        return cls(
            {feature: (inside, total) for feature, inside, total in counts.collect()}
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with a ``text`` column holding the article's words, single-spaced.

        Character references are decoded. Scripts, styles and marked-up boilerplate, such as menus,
        adverts and comments, are removed even inside the article. A null page, or one with no
        article words, yields an empty string. Rows are processed independently, and an existing
        ``text`` column is overwritten. Pages are never truncated, ties go to the first region, and
        empty input produces no rows.
        """

        def extract_batch(htmls: pa.Array) -> list:
            return [[self.text_of(html) for html in htmls.to_pylist()]]

        return map_texts(
            pages,
            extract_batch,
            "text string",
            keep=pages.drop("html").columns,
            column="html",
        )

    def text_of(self, html: str) -> str:
        """Extract the main text of a single page."""
        tokens = tokenize(html)
        features = _features(tokens)
        weights = {feature: self.weight(feature) for feature in set(features)}
        region = find_max_subarray(
            weights[f] * token.count for f, token in zip(features, tokens)
        )
        return " ".join("".join(token.text for token in tokens[region]).split())

    def weight(self, feature: str) -> float:
        """Return the score of a word or tag, smoothed with the prior as one pseudo-observation."""
        inside, total = self.counts.get(feature, (0, 0))
        probability = (inside + _prior(feature)) / (total + 1)
        return probability if feature in (WORD, LINK_WORD) else math.log(probability)


def _prior(feature: str) -> float:
    if feature == LINK_WORD:
        return 0.1
    return 0.9 if feature == WORD or feature.strip("</>") in PROSE_TAGS else 0.3


def _features(tokens: list[Token]) -> list[str]:
    """Return each token's feature, treating an article start tag right after a heading as ``<p>``.

    A labelled region excludes its own start tag, so that tag's learned weight would otherwise cut
    off the headline.
    """
    features, after_heading = [], False
    for token in tokens:
        is_continuation = after_heading and token.feature in ARTICLE_START_TAGS
        features.append("<p>" if is_continuation else token.feature)
        if token.count and not is_continuation:
            after_heading = token.feature in HEADING_END_TAGS
    return features


def _select_content_marker(tokens: list[Token]) -> int | None:
    """Return the most specific marker covering at least half of the page's words, or ``None``.

    A marker that covers fewer words may belong to a teaser.
    """
    words = [token for token in tokens if token.feature == WORD]
    total = sum(token.count for token in words)
    for marker in (IN_ARTICLE, IN_MAIN):
        if 0 < total <= 2 * sum(token.count for token in words if token.mark >= marker):
            return marker
    return None


def _feature_counts(htmls: pa.Array) -> list:
    """Aggregate feature counts over a batch of pages and return them in the first page's row."""
    inside, total = Counter(), Counter()
    for html in htmls.to_pylist():
        tokens = tokenize(html)
        if (marker := _select_content_marker(tokens)) is None:
            continue
        for token in tokens:
            total[token.feature] += token.count
            if token.mark >= marker:
                inside[token.feature] += token.count
    rows = [(feature, inside[feature], count) for feature, count in total.items()]
    return [[rows, *[[]] * (len(htmls) - 1)]]

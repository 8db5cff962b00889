"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Labels are document-level, so each line inherits its document's label during training. Chunks of
lines from different documents are concatenated so that the CRF learns that quality can change
within a text. The model has a few thousand parameters; scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, posexplode, xxhash64

from ordercast.llm.batches import list_column, map_texts
from ordercast.llm.chain_crf import ChainCrf
from ordercast.llm.learning import Calibration, sample_labelled_docs
from ordercast.llm.line_features import BASIS, NUM_FEATURES, extract_line_features
from ordercast.llm.words import Lists

LINES_PER_CHUNK = 16
CHUNKS_PER_CHAIN = 2

# Fallback when there are no labels: a text that is half good has probability 0.5.
DEFAULT_CALIBRATION = Calibration(slope=8.0, intercept=-4.0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level CRF and a calibration from ``good_share`` to the probability of label 1."""

    field: ChainCrf
    calibration: Calibration = DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_docs: int = 10_000,
        max_lines: int = 60_000,
        ridge: float = 3.0,
    ) -> "QualityModel":
        """Fit the model on ``labels`` (``doc_id``, ``label``; 1 is good) and the texts of ``docs``.

        Training uses at most ``max_docs`` labelled documents, and the CRF at most ``max_lines`` of
        their lines, both sampled by hash. With no labels, every text containing words scores 0.5.
        """
        sample = sample_labelled_docs(docs, labels, max_docs)
        model = cls(
            ChainCrf.fit(*_build_training_chains(sample, max_lines), BASIS, ridge)
        )
        scored = model.score(sample, keep=["doc_id", "label"]).filter("n_lines > 0")
        calibration_data = (
            scored.select("doc_id", "good_share", "label").toArrow().sort_by("doc_id")
        )
        calibration = DEFAULT_CALIBRATION.refit(
            calibration_data["good_share"].to_numpy(),
            calibration_data["label"].to_numpy(),
        )
        return replace(model, calibration=calibration)

    def score(self, docs: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (default: all) plus ``score``, ``good_share`` and ``n_lines``.

        ``good_share`` is the length-weighted mean probability that a line is good, and ``score`` is
        the probability that the document is good. Null texts and texts without words score 0.
        Rows are scored independently, and existing columns with these names are overwritten. Texts
        are never truncated, and empty input returns no rows.
        """
        return map_texts(
            docs,
            self._scores,
            "score double, good_share double, n_lines long",
            keep=keep,
        )

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``line`` (1-based), ``chance`` and ``good`` for each line with words."""
        output_schema = "lines array<struct<line: long, chance: double>>"
        lines = map_texts(docs, self._line_chances, output_schema, keep=["doc_id"])
        return lines.select("doc_id", inline("lines")).withColumn(
            "good", col("chance") >= 0.5
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, leaving columns unchanged."""
        temp_col = "score" + "_" * max(map(len, docs.columns))
        scored = map_texts(
            docs, lambda texts: self._scores(texts)[:1], f"{temp_col} double"
        )
        return scored.filter(col(temp_col) >= threshold).drop(temp_col)

    def _scores(self, texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        good_bytes = self.field.marginals(lines.codes, lines.bounds) * lines.lengths
        total_bytes = Lists(lines.lengths, lines.bounds).reduce(np.add)
        good_share = Lists(good_bytes, lines.bounds).reduce(np.add) / np.maximum(
            total_bytes, 1
        )
        return [
            np.where(total_bytes > 0, self.calibration(good_share), 0),
            good_share,
            np.diff(lines.bounds),
        ]

    def _line_chances(self, texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        fields = [lines.numbers, self.field.marginals(lines.codes, lines.bounds)]
        return [
            list_column(
                pa.StructArray.from_arrays(fields, ["line", "chance"]), lines.bounds
            )
        ]


def _line_codes(texts: pa.Array) -> list:
    lines = extract_line_features(texts)
    codes_per_line = list_column(
        lines.codes.ravel(), np.arange(len(lines.codes) + 1) * NUM_FEATURES
    )
    return [list_column(codes_per_line, lines.bounds)]


def _build_training_chains(sample: DataFrame, max_lines: int) -> tuple[np.ndarray, ...]:
    """Return feature codes, chain offsets and labels for shuffled chunks of the sample's lines."""
    lines = (
        map_texts(
            sample,
            _line_codes,
            "lines array<array<smallint>>",
            keep=["doc_id", "label"],
        )
        .select("doc_id", "label", posexplode("lines").alias("line", "codes"))
        .withColumn("run", xxhash64("doc_id", floor(col("line") / LINES_PER_CHUNK)))
        .orderBy("run", "line")
        .limit(max_lines)
        .toArrow()
    )
    codes = (
        lines["codes"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    chunk_starts = np.unique(lines["run"].to_numpy(), return_index=True)[1]
    return (
        codes,
        np.append(chunk_starts[::CHUNKS_PER_CHAIN], len(codes)),
        lines["label"].to_numpy(),
    )

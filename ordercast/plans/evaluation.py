"""Jobs that convert precomputed scores into predictions and evaluate them against actual orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordercast import config
from ordercast.functions.codes import pair_key
from ordercast.operators import decisions, evaluation, score_quality, yardsticks
from ordercast.operators.bootstrap import bootstrap_final_score
from ordercast.operators.counts import select_candidates
from ordercast.operators.labels import (
    build_ground_truth,
    get_ordered_pairs,
    with_labels,
)
from ordercast.schemas import PAIR_KEY
from ordercast.session import resolve_output_dir
from ordercast.sources.parquet import write_and_read_cutoffs
from ordercast.sources.submission import read_submission, write_submission
from ordercast.sources.tables import read_actions, read_table


def _scores(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = ()
) -> DataFrame:
    scores = read_table(spark, data_dir, "pair_scores")
    return scores.filter(col("cutoff").isin(*cutoffs)) if cutoffs else scores


def _load_ground_truth(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date], category: int
) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return build_ground_truth(
        read_actions(spark, data_dir), products, cutoffs, category
    )


def submission_export(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.PREDICTION_CUTOFF,
    threshold: float = config.THRESHOLD,
    single_file: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the submission file with each user's top product, if its score meets the threshold.

    Ties are broken by lowest ``sku_id``, and null or NaN scores are ignored. Returns the pairs read
    back from the file.
    """
    predictions = decisions.select_predictions(
        _scores(spark, data_dir, [cutoff]), threshold
    )
    path = write_submission(
        predictions, resolve_output_dir(spark, output_dir), single_file=single_file
    )
    return read_submission(spark, path)


def decision_store(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = (),
    threshold: float = config.THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each user's top product and purchase decision, partitioned by cutoff, and read them back.

    If ``cutoffs`` is given, only those partitions are overwritten. Defaults to all scored cutoffs.
    """
    user_decisions = decisions.apply_threshold(
        _scores(spark, data_dir, cutoffs), threshold
    )
    return write_and_read_cutoffs(
        user_decisions, f"{resolve_output_dir(spark, output_dir)}/decisions", cutoffs
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scored pairs within each cutoff so that a campaign can select the top N.

    Pairs are deduplicated by keeping the highest score. ``overall_rank`` is per cutoff and
    ``user_rank`` is per cutoff and user. Ties are broken by ascending ID.
    """
    return decisions.rank_scores(_scores(spark, data_dir))


def ground_truth_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
) -> DataFrame:
    """Return the actual orders after each cutoff for catalogue products in the target category.

    Returns one row per cutoff and pair, with its order count in ``order_rows``. Buyers with no
    prior activity are included.
    """
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return ground_truth.select(
        "cutoff", *PAIR_KEY, pair_key().alias("pair_key"), "order_rows"
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Compute precision, recall and F-scores per cutoff, plus mean scores across cutoffs.

    Each user's top product is predicted if it meets the threshold. F11 is the user-level metric and
    F12 the pair-level metric. A cutoff without predictions or orders scores 0.
    """
    predictions = decisions.select_predictions(
        _scores(spark, data_dir, cutoffs), threshold
    )
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return evaluation.with_mean_scores(
        evaluation.evaluate_top1_predictions(predictions, ground_truth, cutoffs)
    )


def evaluation_against_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    threshold: float = config.THRESHOLD,
    truth_path: str | None = None,
) -> DataFrame:
    """Evaluate every pair that meets the threshold against a table of labelled pairs.

    ``truth_path`` is a Parquet dataset with ``cutoff``, ``user_id``, ``sku_id`` and ``label``. If
    omitted, the category's labelled candidates are used, which excludes non-candidate buyers.
    """
    if truth_path:
        ground_truth = spark.read.parquet(truth_path)
    else:
        actions = read_actions(spark, data_dir)
        candidates = select_candidates(actions.filter(col("cate") == category), cutoffs)
        ground_truth = with_labels(candidates, get_ordered_pairs(actions, cutoffs))
    scores = decisions.filter_valid_scores(_scores(spark, data_dir, cutoffs))
    return evaluation.evaluate_predictions(
        scores.filter(col("score") >= threshold), ground_truth, cutoffs
    )


def prediction_hits_misses(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Classify the prediction outcome for each predicted or actual buyer.

    ``outcome`` is ``pair_hit``, ``wrong_product`` or ``false_alarm`` for a predicted buyer. A false
    negative is either ``below_threshold`` (recoverable with a lower threshold) or ``never_scored``
    (recoverable only with a larger candidate set).
    """
    user_decisions = decisions.apply_threshold(
        _scores(spark, data_dir, cutoffs), threshold
    )
    return evaluation.user_outcomes(
        user_decisions, _load_ground_truth(spark, data_dir, cutoffs, category)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    max_pct: int = 50,
    scores_path: str | None = None,
) -> DataFrame:
    """Evaluate thresholds in 1% steps and flag the one with the best mean backtest score.

    To tune the purchase model's own threshold, pass a backtest's ``decisions`` as ``scores_path``.
    """
    scores = (
        spark.read.parquet(scores_path)
        if scores_path
        else _scores(spark, data_dir, cutoffs)
    )
    top_products = decisions.top_product_per_user(scores)
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return evaluation.sweep_thresholds(top_products, ground_truth, cutoffs, max_pct)


def backtest_score_uncertainty(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    threshold: float = config.THRESHOLD,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute each backtest score and its standard error, to distinguish improvements from noise.

    The standard error is bootstrapped by resampling the ``user_count`` predicted or actual buyers
    with replacement. Results are reproducible for a given seed.
    """
    predictions = decisions.select_predictions(
        _scores(spark, data_dir, cutoffs), threshold
    )
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return bootstrap_final_score(predictions, ground_truth, cutoffs, resamples, seed)


def score_auc_logloss(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
) -> DataFrame:
    """Compute AUC and log loss of the scores against actual orders, independent of any threshold.

    Uses each pair's highest score within [0, 1]. ``auc`` is exact, and null if only one class is
    present.
    """
    scores = _scores(spark, data_dir)
    actions = read_actions(spark, data_dir)
    return score_quality.compute_auc_and_log_loss(
        score_quality.label_scores(scores, actions, cutoffs)
    )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    edges: tuple[float, ...] = score_quality.SCORE_BIN_EDGES,
) -> DataFrame:
    """Compare predicted order probabilities with observed order rates by score bin.

    ``band`` is the bin index: the number of edges at or below the score. A gap between
    ``mean_score`` and ``order_rate`` indicates miscalibration, so the threshold cannot be read as a
    probability. ``lift`` is the bin's order rate divided by the cutoff's overall rate.
    """
    scores = _scores(spark, data_dir)
    actions = read_actions(spark, data_dir)
    return score_quality.calibration(
        score_quality.label_scores(scores, actions, cutoffs), edges
    )


def candidate_recall_by_window(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    windows: tuple[int, ...] = config.WIDE_WINDOWS,
) -> DataFrame:
    """Compute candidate recall and candidate count for each lookback window.

    A model can only predict candidates, so ``pair_recall`` and ``user_recall`` are upper bounds on
    the recall of any model that uses the window.
    """
    category_actions = read_actions(spark, data_dir).filter(col("cate") == category)
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return yardsticks.compute_recall_by_window(
        category_actions, ground_truth, cutoffs, windows
    )


def cart_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.BACKTEST_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    days: int = 3,
) -> DataFrame:
    """Backtest a baseline that predicts the most recently added product still in each user's cart.

    A product is still in the cart if it was added in the last ``days`` days and has not been removed
    or ordered since. A model must outperform this baseline to justify its cost.
    """
    category_actions = read_actions(spark, data_dir).filter(col("cate") == category)
    predictions = yardsticks.predict_cart_baseline(category_actions, cutoffs, days)
    ground_truth = _load_ground_truth(spark, data_dir, cutoffs, category)
    return evaluation.drop_precision_recall(
        evaluation.evaluate_top1_predictions(predictions, ground_truth, cutoffs)
    )

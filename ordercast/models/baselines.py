"""Baseline models using only window counts: logistic regression and an interpretable tree."""

from collections.abc import Iterator, Sequence
from math import floor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from ordercast.models.fitting import build_assembler, with_log_counts, order_probability
from ordercast.session import materialize

SOLVER_TOLERANCE = 1e-9
SOLVER_MAX_ITER = 500


def with_logistic_probability(
    labelled: DataFrame, count_cols: Sequence[str], l2_penalty: float
) -> DataFrame:
    """Fit a logistic regression on ``ln(1 + count)`` and add each row's ``probability``.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients.
    Most candidates share their counts with many others, so training rows are deduplicated and
    weighted by frequency.
    """
    labelled = materialize(labelled)
    weighted = materialize(
        labelled.groupBy("label", *count_cols).agg(count("*").alias("weight"))
    )
    if weighted.select("label").distinct().count() < 2:
        return labelled.withColumn("probability", col("label").cast("double"))

    def assemble_features(df: DataFrame) -> DataFrame:
        scaled, feature_cols = with_log_counts(df, count_cols)
        return build_assembler(feature_cols).transform(scaled)

    model = LogisticRegression(
        regParam=2 * l2_penalty,
        standardization=False,
        weightCol="weight",
        tol=SOLVER_TOLERANCE,
        maxIter=SOLVER_MAX_ITER,
    ).fit(assemble_features(weighted))
    scored = model.transform(assemble_features(labelled))
    return scored.select(*labelled.columns, order_probability().alias("probability"))


def fit_tree_rules(
    labelled: DataFrame, count_cols: Sequence[str], max_depth: int, min_leaf_rows: int
) -> DataFrame:
    """Fit a decision tree and return each leaf's conditions, candidate counts and order rate.

    Uses a regression tree on the 0/1 label. Orders are rare, so a classification tree would prune
    nearly all of its leaves into a single "no order" prediction.
    """
    labelled = materialize(labelled.select("label", *count_cols))
    leaves: list[list[str]] = [[]]
    if not labelled.isEmpty():
        tree = DecisionTreeRegressor(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_rows, seed=0
        )
        model = tree.fit(build_assembler(count_cols).transform(labelled))
        leaves = list(_leaf_conditions(model._call_java("rootNode"), count_cols))

    predicates = [expr(" AND ".join(["true", *conditions])) for conditions in leaves]
    leaf_id = coalesce(
        *[when(predicate, index) for index, predicate in enumerate(predicates)]
    )
    conditions = lit(leaves).cast("array<array<string>>")[col("leaf_id")]
    return (
        labelled.groupBy(leaf_id.alias("leaf_id"))
        .agg(count("*").alias("candidates"), F.sum("label").alias("positives"))
        .select("leaf_id", conditions.alias("conditions"), "candidates", "positives")
        .withColumn("order_rate", col("positives") / col("candidates"))
    )


def _leaf_conditions(node, count_cols: Sequence[str]) -> Iterator[list[str]]:
    """Yield the split conditions on the path from ``node`` to each leaf, from left to right."""
    if node.subtreeDepth() == 0:
        yield []
        return
    feature = count_cols[node.split().featureIndex()]
    threshold = floor(node.split().threshold())
    for comparison, child in (("<=", node.leftChild()), (">", node.rightChild())):
        for child_conditions in _leaf_conditions(child, count_cols):
            yield [f"{feature} {comparison} {threshold}", *child_conditions]

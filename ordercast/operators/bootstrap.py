"""Estimate the standard error of a backtest score by bootstrapping over users."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ordercast.functions.measures import f_scores
from ordercast.operators.evaluation import HIT_COUNTS, match_users, with_user_counts
from ordercast.operators.periods import create_cutoffs_df


def bootstrap_final_score(
    predictions: DataFrame,
    actuals: DataFrame,
    cutoffs: Sequence[date],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the final score and its bootstrap standard error for each cutoff.

    Users with equal hit counts are interchangeable, so Spark first aggregates them into a few
    groups per distinct number of products ordered. Sampling users with replacement is then one
    multinomial draw over those groups, whose cost does not depend on the number of users.
    """
    count_cols = list(HIT_COUNTS)

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(count_cols)
        observed = pdf["users"].to_numpy()
        num_users = observed.sum()
        draws = np.random.default_rng(seed).multinomial(
            num_users, observed / num_users, num_resamples
        )
        samples = np.vstack([observed, draws])
        totals = pd.DataFrame(samples @ pdf[count_cols].to_numpy(), columns=count_cols)
        return totals.assign(
            cutoff=pdf["cutoff"].iloc[0], users=num_users, drawn=totals.index > 0
        )

    counts_ddl = ", ".join(f"{name} BIGINT" for name in ["users", *count_cols])
    scores = (
        with_user_counts(match_users(predictions, actuals))
        .groupBy("cutoff", *count_cols)
        .agg(count("*").alias("users"))
        .groupBy("cutoff")
        .applyInPandas(resample, f"cutoff DATE, drawn BOOLEAN, {counts_ddl}")
        .withColumns(f_scores())
        .groupBy("cutoff")
        .agg(
            F.max("users").alias("user_count"),
            expr("max(final_score) FILTER (WHERE NOT drawn) AS final_score"),
            expr("stddev(final_score) FILTER (WHERE drawn) AS standard_error"),
        )
    )
    return (
        create_cutoffs_df(actuals.sparkSession, cutoffs)
        .join(scores, "cutoff", "left")
        .fillna(0)
    )

"""Jobs that replay a stored table through a streaming job in several micro-batches.

When rerun with the same ``output_dir``, a job resumes where it stopped and processes new files.
To run one of these jobs on a live source instead, use its class from ``ordercast.streaming``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from ordercast import config
from ordercast.config import BoostingConfig, FeatureSpec
from ordercast.models.forecaster import Forecaster
from ordercast.models.purchase import PurchaseModel
from ordercast.session import resolve_output_dir
from ordercast.sources.tables import read_shop
from ordercast.streaming.aggregates import (
    BrandDemand,
    OpenCarts,
    ProductConversion,
    WindowCounts,
)
from ordercast.streaming.alerts import AlertRule, ReplayedBuyerAlerts
from ordercast.streaming.cart_labels import CartOrderLabels
from ordercast.streaming.ingest import ActionIngest
from ordercast.streaming.replay import replay_by_arrival, replay_table
from ordercast.streaming.sessions import UserSessions

BATCHES = 3


def stream_action_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest streaming action lines exactly once, and summarise the table by day and action type.

    Lines are parsed as in ``load_action_files``, and late events are accepted regardless of age.
    """
    job = ActionIngest(spark, f"{resolve_output_dir(spark, output_dir)}/live_actions")
    return (
        replay_table(job, data_dir, "action_lines", batches)
        .groupBy(to_date("action_time").alias("action_day"), "action_type")
        .agg(
            count("*").alias("action_rows"),
            count_distinct("user_id").alias("user_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.PREDICTION_CUTOFF,
    windows: tuple[int, ...] = config.WINDOWS,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the next cutoff's candidates and window counts as actions arrive.

    At the cutoff, the counts are ready and match those of a batch run over the full action log.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_counts/{cutoff}"
    job = WindowCounts(spark, job_dir, cutoff, windows)
    return replay_table(job, data_dir, "user_actions", batches)


def stream_product_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = config.HISTORY_START,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each product's running counts and conversion ratios as actions arrive.

    The ratios match ``product_conversion_ratios`` and cover all actions from ``start`` onwards.
    """
    job = ProductConversion(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_conversion", start
    )
    return replay_table(job, data_dir, "user_actions", batches)


def stream_cart_order_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = config.HORIZON_DAYS,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each cart add in the stream by whether an order follows within the horizon.

    ``order_time`` is the time of the user-product pair's first order at or after the cart add. A
    label of 0 is provisional: it is updated to 1 whenever a matching order arrives.
    """
    job = CartOrderLabels(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_labels", horizon_days
    )
    return replay_table(job, data_dir, "user_actions", batches)


def stream_open_carts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Track cart items that have been neither removed nor ordered.

    Cart state is determined by event time, not arrival order. A removal with the same timestamp as
    the add clears the item.
    """
    job = OpenCarts(spark, f"{resolve_output_dir(spark, output_dir)}/live_carts")
    return replay_table(job, data_dir, "user_actions", batches)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = config.VISIT_GAP_MINUTES,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize the action stream and count each session's actions, views, cart adds and orders.

    Returns one row per session, including open sessions. An inactivity gap longer than
    ``gap_minutes`` ends a session, and a late-arriving action can merge two sessions.
    """
    job = UserSessions(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_sessions", gap_minutes
    )
    return replay_table(job, data_dir, "user_actions", batches)


def stream_trailing_brand_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 3,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Track demand per category and brand over a trailing window that slides daily.

    Each date is treated as a ``cutoff``, with counts of the views, cart adds and orders in the
    preceding ``days`` days.
    """
    job = BrandDemand(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_demand", days
    )
    return replay_table(job, data_dir, "user_actions", batches)


def stream_live_buyer_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    live_from: date = config.BACKTEST_CUTOFFS[0],
    model_path: str | None = None,
    cutoff_count: int = config.NUM_STACKED_CUTOFFS,
    category: int = config.TARGET_CATEGORY,
    threshold: float = config.THRESHOLD,
    spec: FeatureSpec = FeatureSpec(),
    boosting: BoostingConfig = BoostingConfig(),
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore a user's candidates on new activity; alert when a score first reaches the threshold.

    Actions before ``live_from`` are treated as history. The rest are streamed in arrival order,
    and a user is scored for each active day, even if a micro-batch spans several days. Log files
    are replayed in file name order. Without a ``model_path``, a model is trained on cutoffs whose
    label windows end by ``live_from``, and then saved.

    Returns one row per alerted user-product pair, with the score and the time of the user's latest
    action as of the alert.
    """
    shop = read_shop(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    if model_path:
        model = PurchaseModel.load(spark, model_path)
    else:
        forecaster = Forecaster(shop, output_root, spec, boosting)
        model = forecaster.model(
            forecaster.stacked_cutoffs(live_from, cutoff_count + 1)[:-1]
        )
    rule = AlertRule(model, live_from, spec, category, threshold)
    job = ReplayedBuyerAlerts(spark, f"{output_root}/live_alerts", rule)
    job.start_from(shop)
    return replay_by_arrival(job, data_dir, "user_actions", batches)

"""Ingestion jobs that load, merge, validate and scan incoming data.

The loaders read a table of raw lines from ``data_dir``, or CSV files with a header row from
``csv_path``.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordercast import config
from ordercast.config import FeatureSpec
from ordercast.operators.deliveries import measure_late_data_impact
from ordercast.schemas import SHOP_TABLES, TABLES, ShopTables, get_column_names
from ordercast.session import resolve_output_dir
from ordercast.sources import files
from ordercast.sources.csv_files import read_lines, split_into_lines
from ordercast.sources.feature_store import FeatureStore
from ordercast.sources.feeds import ACTION_FEED, FEEDS, USER_FEED
from ordercast.sources.loaders import (
    ActionLoader,
    ActionTable,
    DailyCountTable,
    DimensionTable,
    ReviewTable,
)
from ordercast.sources.parquet import create_empty_df, write_and_read, write_table
from ordercast.sources.refresh import delivery_folder, refresh_shop
from ordercast.sources.scan import map_batches
from ordercast.sources.tables import read_actions, read_table
from ordercast.sources.validation import count_validation_results, validate_action_files

# File name prefix of each table's export files.
EXPORT_PREFIXES = {
    "user_actions": "actions_",
    "user_profiles": "users_",
    "products": "products_",
    "comment_snapshots": "comments_",
}

DEFAULT_SCAN_RANGE = {"start_date": date(2016, 3, 30), "end_date": date(2016, 4, 2)}


def _read_feed_lines(
    spark: SparkSession, data_dir: str, table: str, csv_path: str | None
) -> DataFrame:
    lines_table, feed = FEEDS[table]
    if csv_path:
        return read_lines(spark, csv_path, feed)
    return read_table(spark, data_dir, lines_table)


def _load_actions(table: ActionLoader, data_dir: str, csv_path: str | None) -> None:
    if csv_path:
        table.load_files(csv_path)
    else:
        table.load(read_table(table.spark, data_dir, "action_lines"))


def load_action_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load raw action lines into a typed table partitioned by month, and quarantine invalid lines.

    Reruns load only new lines, including those appended to existing files under ``csv_path``.
    """
    table = ActionTable(spark, f"{resolve_output_dir(spark, output_dir)}/actions")
    _load_actions(table, data_dir, csv_path)
    return table.read()


def load_user_file_gbk(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the GBK-encoded user export into a typed table, preserving its Chinese age bands.

    Every valid line produces a row; users are not deduplicated. Invalid lines are written to
    ``quarantine`` with their original bytes.
    """
    export_dir = f"{resolve_output_dir(spark, output_dir)}/user_export"
    lines = _read_feed_lines(spark, data_dir, "user_profiles", csv_path)
    write_table(USER_FEED.rejected(lines), f"{export_dir}/quarantine")
    return write_and_read(USER_FEED.accepted(lines), f"{export_dir}/rows")


def _merge_dimension(
    spark: SparkSession,
    data_dir: str,
    name: str,
    csv_path: str | None,
    output_dir: str | None,
) -> DataFrame:
    table = DimensionTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}", name
    )
    table.start_from(read_table(spark, data_dir, name))
    table.merge(_read_feed_lines(spark, data_dir, name, csv_path))
    return table.read().replace(["kept", "confirmed"], "unchanged", "outcome")


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a newer user export into a stored copy of the profiles.

    Returns each user with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    return _merge_dimension(spark, data_dir, "user_profiles", csv_path, output_dir)


def catalogue_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a product export into a stored copy of the catalogue.

    Returns each product with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    return _merge_dimension(spark, data_dir, "products", csv_path, output_dir)


def comment_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected review snapshots into a stored copy partitioned by date.

    Returns each row with an ``outcome`` of ``inserted``, ``replaced`` or ``kept``.
    """
    table = ReviewTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/comment_snapshots"
    )
    table.start_from(read_table(spark, data_dir, "comment_snapshots"))
    merged_df = table.merge(
        _read_feed_lines(spark, data_dir, "comment_snapshots", csv_path)
    )
    return merged_df.replace(["updated", "confirmed"], "replaced", "outcome")


def action_file_validation(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Count the valid lines of each action file, and the invalid lines by rejection reason.

    Each line falls into one category: blank, header, wrong field count, invalid timestamp, invalid
    number or accepted. Among accepted lines, ``misfiled`` counts those whose month is not in the
    file name, and ``repeated`` counts duplicates within the file.
    """
    return validate_action_files(
        _read_feed_lines(spark, data_dir, "user_actions", csv_path)
    )


def feed_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by file and validation result for all four feeds.

    Each group includes its first line as a sample.
    """
    reports = []
    for lines_table, feed in FEEDS.values():
        result_counts = count_validation_results(
            read_table(spark, data_dir, lines_table), feed
        )
        reports.append(result_counts.select(lit(lines_table).alias("feed"), "*"))
    return reduce(DataFrame.union, reports)


def _read_export_lines(
    spark: SparkSession, data_dir: str, table: str, csv_path: str | None
) -> DataFrame:
    (lines_table, feed), prefix = FEEDS[table], EXPORT_PREFIXES[table]
    if not csv_path:
        exports = read_table(spark, data_dir, "csv_exports")
        return split_into_lines(
            exports.where(col("file_name").startswith(prefix)), feed
        )
    pattern = f"{files.escape_glob(csv_path)}/{prefix}*"
    if files.exists(spark, csv_path) and not files.glob_exists(spark, pattern):
        return create_empty_df(spark, TABLES[lines_table])
    return read_lines(spark, pattern, feed)


def import_csv_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import a shop's full CSV exports into the four source tables that all other jobs read.

    Files are read from the ``csv_exports`` table or the ``csv_path`` directory. Their names start
    with ``actions_``, ``users_`` (GBK-encoded), ``products_`` or ``comments_``. All valid actions
    are kept; users, products and snapshots are deduplicated by key, keeping the last line of the
    latest file.

    The ``DATA_DIR`` file in the output directory holds the ``data_dir`` for downstream jobs.
    Returns the union of all four tables, tagged with ``table_name``, with missing columns as null.
    """
    lines = {
        table: _read_export_lines(spark, data_dir, table, csv_path)
        for table in SHOP_TABLES
    }
    output_root = resolve_output_dir(spark, output_dir)
    empty_shop = ShopTables(
        *(create_empty_df(spark, TABLES[table]) for table in SHOP_TABLES)
    )
    tables_dir = f"{delivery_folder(output_root, empty_shop, lines)}/tables"
    tagged_dfs = [
        df.select(lit(table).alias("table_name"), *get_column_names(table))
        for table, df in zip(SHOP_TABLES, refresh_shop(empty_shop, lines, tables_dir))
    ]
    if files.read_text_file(spark, f"{output_root}/DATA_DIR") != tables_dir:
        files.write_text_file(spark, f"{output_root}/DATA_DIR", tables_dir)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _refresh_daily_counts(
    spark: SparkSession, data_dir: str, csv_path: str | None, output_dir: str | None
) -> DailyCountTable:
    table = DailyCountTable.within(spark, resolve_output_dir(spark, output_dir))
    table.start_from(read_actions(spark, data_dir))
    _load_actions(table, data_dir, csv_path)
    return table


def daily_counts_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving actions exactly once into the daily count table that backs all features.

    The action log is read on the first run, and again only if its files change.

    Returns one row per day and candidate. ``late_actions`` counts the actions that came from late
    deliveries.
    """
    return _refresh_daily_counts(spark, data_dir, csv_path, output_dir).read()


def features_from_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = config.TRAINING_CUTOFF,
    spec: FeatureSpec = FeatureSpec(),
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a cutoff's labelled features from the daily counts, including late-arriving actions.

    This refreshes a stale feature set without the cost of rescanning the action log. The result
    overwrites the stored feature set, and later jobs with the same ``output_dir`` also use the
    daily counts.
    """
    store_dir = resolve_output_dir(spark, output_dir)
    _refresh_daily_counts(spark, data_dir, csv_path, store_dir)
    return (
        FeatureStore.open(spark, data_dir, store_dir, spec)
        .labelled([cutoff])
        .drop("cutoff")
    )


def late_action_cutoff_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[date, ...] = config.LABELLED_CUTOFFS,
    spec: FeatureSpec = FeatureSpec(),
    csv_path: str | None = None,
) -> DataFrame:
    """Report which stored feature sets late-arriving actions make stale, and how much each changes.

    For each cutoff, counts new candidates, existing candidates whose window counts increase, and
    those whose label flips to 1. ``late_history_actions`` counts late actions dated before the
    cutoff; any of them can change a conversion ratio, so they also mark the set as ``stale``.
    """
    late_actions = ACTION_FEED.accepted(
        _read_feed_lines(spark, data_dir, "user_actions", csv_path)
    )
    return measure_late_data_impact(
        read_actions(spark, data_dir), late_actions, cutoffs, spec
    )


def _filter_date_range(
    batch: pd.DataFrame, start_date: date | str, end_date: date | str
) -> pd.DataFrame:
    bounds = pd.Timestamp(start_date), pd.Timestamp(end_date)
    return batch[batch["action_time"].between(*bounds, inclusive="left")]


def scan_with_caller_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    transform: Callable | None = _filter_date_range,
    arguments: Mapping | None = None,
) -> DataFrame:
    """Apply ``transform(batch, **arguments)`` to each pandas batch of the action log.

    The transform must preserve the columns. The default filters to ``[start_date, end_date)``,
    which defaults to three days around the first backtest. Pass ``transform=None`` to return the
    log unchanged.
    """
    if transform is _filter_date_range:
        arguments = {**DEFAULT_SCAN_RANGE, **(arguments or {})}
    actions = read_actions(spark, data_dir).select(*get_column_names("user_actions"))
    return map_batches(actions, transform, arguments)

"""Definitions of the four CSV feeds, and parsing of raw lines into valid and rejected records.

A raw line is a row of ``line_id``, ``file_name`` and the line content. Fields are comma-delimited,
without quoting or trimming. Malformed lines never fail a job.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, decode, lit, size, split, when

from ordercast.functions.fields import Field, split_fields
from ordercast.session import SETTINGS_LOCK, session_settings

# Spark needs these settings to decode GBK, and reads them when the expression is analysed.
_DECODER_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
# The decoder replaces invalid bytes with U+FFFD and maps unassigned codes to the private use area.
_UNDECODABLE_PATTERN = r"[\x{FFFD}\p{Co}]"


@dataclass(frozen=True)
class Feed:
    """The file format of an input feed. ``key`` lists the primary key columns, if any."""

    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    encoding: str | None = None

    @property
    def raw_column(self) -> str:
        """The name of the raw line column: binary for a custom encoding, otherwise string."""
        return "raw_bytes" if self.encoding else "raw_line"

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(field.heading or field.name for field in self.fields)

    @property
    def accepted_schema(self) -> str:
        """The DDL schema of the DataFrame returned by ``accepted``."""
        return ", ".join(
            ["line_id BIGINT", *(f"{f.name} {f.sql_type}" for f in self.fields)]
        )

    @property
    def rejected_schema(self) -> str:
        """The DDL schema of the DataFrame returned by ``rejected``."""
        raw_column_def = f"{self.raw_column} {'BINARY' if self.encoding else 'STRING'}"
        return f"line_id BIGINT, file_name STRING, {raw_column_def}, reason STRING"

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add the parsed fields and a rejection ``reason``, which is null for valid lines."""
        text = col("text")
        time_fields = [
            (field, token) for field, token in self._parts(text) if field.is_time
        ]
        has_valid_times = _all_of(
            [f.is_well_formed(token) & f.is_real(token) for f, token in time_fields]
        )
        reason = (
            when(self._is_usable(text), None)
            .when(text.isNull() | (text == ""), "blank")
            .when(self._is_undecodable(text), "bad_encoding")
            .when(text == self.header, "header")
            .when(size(split(text, ",")) != len(self.fields), "bad_shape")
            .when(~has_valid_times, "bad_time")
            .when(~text.rlike(self._line_pattern), "bad_number")
            .otherwise("out_of_range")
            .alias("reason")
        )
        return self._with_text(lines).select(*lines.columns, *self._values(), reason)

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Parse the valid lines into typed rows, keeping their ``line_id``."""
        valid_df = self._with_text(lines).filter(self._is_usable(col("text")))
        return valid_df.select("line_id", *self._values())

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines unchanged, with the first matching rejection ``reason``."""
        invalid_df = self.classify(lines).filter(col("reason").isNotNull())
        return invalid_df.select("line_id", "file_name", self.raw_column, "reason")

    @property
    def _line_pattern(self) -> str:
        return rf"\A{','.join(field.pattern for field in self.fields)}\z"

    def _with_text(self, lines: DataFrame) -> DataFrame:
        if not self.encoding:
            return lines.withColumn("text", col(self.raw_column))
        with SETTINGS_LOCK, session_settings(lines.sparkSession, _DECODER_SETTINGS):
            return lines.withColumn("text", decode(self.raw_column, self.encoding))

    def _is_undecodable(self, text: Column) -> Column:
        return text.rlike(_UNDECODABLE_PATTERN) if self.encoding else lit(False)

    def _is_usable(self, text: Column) -> Column:
        """Validate the format with one regex; only time and bounded fields need value checks."""
        checks = [text.rlike(self._line_pattern), ~self._is_undecodable(text)]
        for field, token in self._parts(text):
            if field.is_time:
                checks.append(field.is_real(token))
            if field.bounds:
                checks.append(field.value(token).between(*field.bounds))
        return _all_of(checks)

    def _parts(self, text: Column) -> list[tuple[Field, Column]]:
        return list(zip(self.fields, split_fields(text, len(self.fields))))

    def _values(self) -> list[Column]:
        return [
            field.value(token).alias(field.name)
            for field, token in self._parts(col("text"))
        ]


def _all_of(conditions: list[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


ACTION_FEED = Feed(
    (
        Field("user_id", "BIGINT"),
        Field("sku_id", "BIGINT"),
        Field("action_time", "TIMESTAMP_NTZ", heading="time"),
        Field("model_id", "INT", optional=True),
        Field("action_type", "INT", heading="type"),
        Field("cate", "INT"),
        Field("brand", "INT"),
    )
)

USER_FEED = Feed(
    (
        Field("user_id", "BIGINT"),
        Field("age", "STRING", optional=True),
        Field("sex", "INT", optional=True),
        Field("user_lv_cd", "INT", optional=True),
        Field("user_reg_tm", "DATE", optional=True),
    ),
    key=("user_id",),
    encoding="GBK",
)

PRODUCT_FEED = Feed(
    (
        Field("sku_id", "BIGINT"),
        Field("a1", "INT"),
        Field("a2", "INT"),
        Field("a3", "INT"),
        Field("cate", "INT"),
        Field("brand", "INT"),
    ),
    key=("sku_id",),
)

REVIEW_FEED = Feed(
    (
        Field("dt", "DATE"),
        Field("sku_id", "BIGINT"),
        Field("comment_num", "INT", bounds=(0, 4)),
        Field("has_bad_comment", "INT", bounds=(0, 1)),
        Field("bad_comment_rate", "DOUBLE", bounds=(0, 1)),
    ),
    key=("dt", "sku_id"),
)

# Maps each shop table to its raw line table and feed definition.
FEEDS = {
    "user_actions": ("action_lines", ACTION_FEED),
    "user_profiles": ("user_lines", USER_FEED),
    "products": ("product_lines", PRODUCT_FEED),
    "comment_snapshots": ("comment_lines", REVIEW_FEED),
}

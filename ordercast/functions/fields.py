"""Validate and parse the fields of raw CSV lines."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

# Validation regex for each SQL type. The digit limits prevent overflow, and integers may have a
# fractional part because exports write them as floats.
_FRACTION_PATTERN = r"(?:\.[0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PATTERNS = {
    "BIGINT": "-?[0-9]{1,18}" + _FRACTION_PATTERN,
    "INT": "-?[0-9]{1,9}" + _FRACTION_PATTERN,
    "DOUBLE": "-?[0-9]{1,9}" + _FRACTION_PATTERN,
    "DATE": _DATE_PATTERN,
    "TIMESTAMP_NTZ": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "STRING": "[^,]+",
}


def split_fields(line: Column, num_fields: int) -> list[Column]:
    """Extract ``num_fields`` comma-separated fields. Substrings are cheaper than ``split``."""
    prefixes = [
        substring_index(line, ",", position) for position in range(1, num_fields + 1)
    ]
    return [substring_index(prefix, ",", -1) for prefix in prefixes]


def strip_fraction(text: Column) -> Column:
    """Truncate ``7.0`` or ``7.9`` to ``7``, avoiding a float cast that could lose id precision."""
    return substring_index(text, ".", 1)


@dataclass(frozen=True)
class Field:
    """Column definition for a feed. ``heading`` is its CSV header, if different from ``name``."""

    name: str
    sql_type: str
    optional: bool = False
    bounds: tuple[float, float] | None = None
    heading: str | None = None

    @property
    def is_whole_number(self) -> bool:
        """Whether the field has an integer type, as used for ids and codes."""
        return self.sql_type in ("BIGINT", "INT")

    @property
    def is_time(self) -> bool:
        """Whether the field has a date or timestamp type."""
        return self.sql_type in ("DATE", "TIMESTAMP_NTZ")

    @property
    def pattern(self) -> str:
        """The regex that the field's raw text must match."""
        return f"(?:{PATTERNS[self.sql_type]}){'?' if self.optional else ''}"

    def value(self, text: Column) -> Column:
        """Cast text to the field's type. Empty text and invalid dates become null."""
        value = (strip_fraction(text) if self.is_whole_number else text).try_cast(
            self.sql_type
        )
        # A failed cast throws a costly internal exception, so skip it for the common empty case.
        return when(text != "", value) if self.optional else value

    def is_well_formed(self, text: Column) -> Column:
        """Check whether the text matches the field's pattern."""
        return text.rlike(rf"\A{self.pattern}\z")

    def is_real(self, text: Column) -> Column:
        """Check whether well-formed text is empty or castable. For example, 30 February fails."""
        return (text == "") | self.value(text).isNotNull()

"""Encode profile attributes and identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from ordercast.schemas import UNKNOWN

# Age band labels from the profile export, youngest first, mapped to their lower bounds.
AGE_BANDS = {
    "15岁以下": 0,
    "16-25岁": 16,
    "26-35岁": 26,
    "36-45岁": 36,
    "46-55岁": 46,
    "56岁以上": 56,
}

# Profile codes for male, female and undisclosed, mapped to their feature values.
SEX_CODES = {0: -1, 1: 0, 2: 1}


def _recode(
    value: Column, sources: Sequence, targets: Sequence, default: Column
) -> Column:
    cases = [when(value == source, target) for source, target in zip(sources, targets)]
    return coalesce(*cases, default)


def age_ordinal(age: Column) -> Column:
    """Encode the six age bands as 0 to 5, or -1 if no label matches exactly."""
    return _recode(age, list(AGE_BANDS), range(len(AGE_BANDS)), lit(UNKNOWN))


def age_lower_bound(age: Column) -> Column:
    """Return the lower bound of an age band, or -1 if no label matches exactly."""
    return _recode(age, list(AGE_BANDS), list(AGE_BANDS.values()), lit(UNKNOWN))


def encode_sex(sex: Column) -> Column:
    """Map a sex code to its feature value. Unmapped codes pass through and null becomes -1."""
    return _recode(
        sex, list(SEX_CODES), list(SEX_CODES.values()), coalesce(sex, lit(UNKNOWN))
    )


def pair_key() -> Column:
    """Build the composite key ``<user_id>-<sku_id>`` for consumers that need one key column."""
    return concat_ws("-", "user_id", "sku_id")

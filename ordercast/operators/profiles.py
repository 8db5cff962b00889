"""User profile transformations for model features and analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordercast.functions.codes import age_lower_bound, age_ordinal, encode_sex
from ordercast.schemas import SEX_UNDISCLOSED, UNKNOWN


def user_features(users: DataFrame) -> DataFrame:
    """Encode age, sex and user level as non-null integers for every profile."""
    return users.select(
        "user_id",
        age_ordinal(col("age")).alias("age"),
        encode_sex(col("sex")).alias("sex"),
        coalesce("user_lv_cd", lit(UNKNOWN)).alias("user_lv_cd"),
    )


def get_complete_profiles(users: DataFrame) -> DataFrame:
    """Return the profiles that have no nulls, with a numeric age and flags for unknown values."""
    age = age_lower_bound(col("age"))
    age_unknown = age == UNKNOWN
    sex_undisclosed = col("sex") == SEX_UNDISCLOSED
    return users.dropna().select(
        "user_id",
        age.alias("age_lower_bound"),
        "sex",
        "user_lv_cd",
        "user_reg_tm",
        age_unknown.alias("age_unknown"),
        sex_undisclosed.alias("sex_undisclosed"),
        (~age_unknown & ~sex_undisclosed).alias("full_info"),
    )

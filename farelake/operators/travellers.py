"""Joins of flights and bookings to user profiles.

The join key can be heavily skewed, since a corporate booking desk may book many trips under one
user code. Every join here therefore uses ``join_lookup`` or pre-aggregates by user code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from farelake.functions.rows import sum_or_zero
from farelake.operators.joins import join_lookup

GENDER_NOT_STATED = "none"


def join_user_profiles(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Join trips to profiles on user code, one row per match. Unmatched trips are dropped."""
    profiles = users.withColumn("user_code", col("code"))
    return join_lookup(trips, profiles, ["user_code"]).select(
        *trips.columns, *users.columns
    )


def drop_unstated_gender(users: DataFrame) -> DataFrame:
    """Drop users who declined to state a gender. Users with a null gender are kept."""
    return users.filter(~col("gender").eqNullSafe(GENDER_NOT_STATED))


def audit_profile_join(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize the cardinality of ``join_user_profiles`` in one row without running that join."""
    user_code = col("user_code")
    trip_count = col("trip_rows")
    profile_count = col("profiles")
    key_counts = (
        trips.groupBy(user_code)
        .agg(count("*").alias("trip_rows"))
        .join(
            users.groupBy(col("code").alias("user_code")).agg(
                count("*").alias("profiles")
            ),
            "user_code",
            "left",
        )
    )
    count_exprs = {
        "input_rows": trip_count,
        "null_code_rows": when(user_code.isNull(), trip_count),
        "unknown_rows": when(
            user_code.isNotNull() & profile_count.isNull(), trip_count
        ),
        "single_rows": when(profile_count == 1, trip_count),
        "multiplied_rows": when(profile_count > 1, trip_count),
        "joined_rows": trip_count * profile_count,
    }
    return key_counts.agg(
        *(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items())
    )

"""Column expressions that calibrate and range-check values by `reading_type`, using a static profile."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.columns import nan_to_null
from furrow.profiles import Profile, TypeProfile


def get_profile_setting(profile: Profile, field: str) -> Column:
    """Look up a `TypeProfile` field for each row's reading type."""
    setting = F.when(F.lit(False), None)
    for reading_type, type_profile in profile.items():
        setting = setting.when(
            F.col("reading_type") == reading_type, getattr(type_profile, field)
        )
    return setting.otherwise(getattr(TypeProfile(), field)).cast("double")


def calibrate_value(profile: Profile, value_col: str = "value") -> Column:
    """Apply the reading type's multiplier and offset to the value."""
    return F.col(value_col) * get_profile_setting(
        profile, "multiplier"
    ) + get_profile_setting(profile, "offset")


def is_out_of_range(profile: Profile, value_col: str = "value") -> Column:
    """Check whether a value is outside its type's valid range. False for missing values and types without a range."""
    value = nan_to_null(value_col)
    out_of_range = (value < get_profile_setting(profile, "low")) | (
        value > get_profile_setting(profile, "high")
    )
    return F.coalesce(out_of_range, F.lit(False))

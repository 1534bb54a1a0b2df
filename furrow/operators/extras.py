"""Pass a feed's extra columns through an operator without column name collisions."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from furrow.functions.columns import make_unique_name
from furrow.schema import BATCH, READING_COLUMNS, AUXILIARY_COLUMNS


def apply_preserving_extra_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    uses: Collection[str] = (),
) -> DataFrame:
    """Apply `transform`, temporarily aliasing all columns except the standard reading columns and those in `uses`.

    This prevents the transform's intermediate columns from overwriting extra columns. If it adds an output column
    such as `date` that collides with an extra column, the extra column is restored as `date_2`.
    """
    known_columns = {BATCH, *READING_COLUMNS, *AUXILIARY_COLUMNS, *uses}
    aliases = [
        name if name in known_columns else f"_extra_{index}"
        for index, name in enumerate(df.columns)
    ]
    extras_by_alias = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name not in known_columns
    }
    if not extras_by_alias:
        return transform(df)
    result_df = transform(df.toDF(*aliases))
    output_names = [
        name.lower() for name in result_df.columns if name not in extras_by_alias
    ]
    restored_names = {
        alias: (
            make_unique_name(name, [*output_names, *extras_by_alias.values()])
            if name.lower() in output_names
            else name
        )
        for alias, name in extras_by_alias.items()
    }
    return result_df.toDF(
        *(restored_names.get(name, name) for name in result_df.columns)
    )

"""Predict a fault probability for each series and day, using technician inspections as training labels.

The features capture three probe failure modes: stuck values, increased noise and level shifts. Each is measured
relative to the series' own typical days, so a single logistic regression covers all reading types.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clamp, finite_or
from furrow.models.decomposition import (
    compute_hourly_medians,
    robust_sigma,
    series_median,
    with_residual,
)
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import SERIES_KEYS

_FEATURES = ("stuck", "noisy", "shifted")

# Cap features at about 20 times the baseline, since larger ratios add no information.
_LOG_RATIO_LIMIT = 3.0


def score_days(
    df: DataFrame, inspections: DataFrame, holdout_days: int = 5
) -> DataFrame:
    """Predict `fault_probability` per series and UTC date, holding out the last `holdout_days` days of labels."""
    daily_features = truncate_lineage(compute_fault_features(df))
    labels = (
        inspections.filter(F.col("faulty").isNotNull())
        .groupBy(
            *SERIES_KEYS,
            F.col("inspected_on").alias("date"),
            F.col("faulty").cast("double").alias("label"),
        )
        .agg(F.count("*").cast("double").alias("verdicts"))
    )
    labelled = truncate_lineage(labels.join(daily_features, [*SERIES_KEYS, "date"]))
    last_label_date = F.lit(labelled.agg(F.max("date")).first()[0]).cast("date")
    is_holdout = F.coalesce(
        F.col("date") > F.date_sub(last_label_date, holdout_days), F.lit(False)
    )

    scored = _with_fault_probability(
        daily_features, training=labelled.filter(~is_holdout)
    )
    return scored.select(
        *SERIES_KEYS,
        "date",
        "reading_count",
        is_holdout.alias("is_holdout"),
        "fault_probability",
    )


def compute_fault_features(df: DataFrame) -> DataFrame:
    """Compute `stuck`, `noisy` and `shifted` features per series and UTC date. All are near zero on a normal day."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    residual = F.col("residual")
    daily_stats = (
        with_residual(truncate_lineage(compute_hourly_medians(df)))
        .withColumns(
            {
                "step": F.abs(residual - F.lag(residual).over(series_window)),
                "repeats": (F.col("value") == F.lag("value").over(series_window)).cast(
                    "double"
                ),
            }
        )
        .withColumns(
            {
                "roughness": series_median("step", "day"),
                "offset": F.abs(series_median(residual, "day")),
            }
        )
        .groupBy(*SERIES_KEYS, "day")
        .agg(
            F.sum("count").alias("reading_count"),
            *(F.avg(name).alias(name) for name in ("repeats", "roughness", "offset")),
        )
    )

    def clamped_log_ratio(column: str, baseline: Column) -> Column:
        return clamp(
            F.log(F.greatest(F.col(column) / robust_sigma(baseline), F.lit(1.0))),
            _LOG_RATIO_LIMIT,
        )

    baseline_roughness = series_median("roughness")
    features = (
        F.col("repeats"),
        clamped_log_ratio("roughness", baseline_roughness),
        clamped_log_ratio(
            "offset", F.greatest(series_median("offset"), baseline_roughness)
        ),
    )
    return daily_stats.select(
        *SERIES_KEYS,
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        "reading_count",
        *(
            finite_or(feature, 0.0).alias(name)
            for name, feature in zip(_FEATURES, features, strict=True)
        ),
    )


def _with_fault_probability(
    daily_features: DataFrame, training: DataFrame
) -> DataFrame:
    fault_count, total = (
        training.agg(F.sum(F.col("label") * F.col("verdicts")), F.sum("verdicts"))
        .fillna(0.0)
        .first()
    )
    if fault_count in (0, total):
        # Training requires both classes, so fall back to the Laplace-smoothed fault rate for every day.
        return daily_features.withColumn(
            "fault_probability", F.lit((fault_count + 1) / (total + 2))
        )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LogisticRegression(weightCol="verdicts", regParam=0.001).fit(
        assembler.transform(training)
    )
    scored = model.transform(assembler.transform(daily_features))
    return scored.withColumn(
        "fault_probability", vector_to_array(F.col("probability"))[1]
    )

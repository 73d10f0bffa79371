"""Forecasting, imputation and no-lockdown counterfactual estimation of hourly counts.

All three use one additive model of log(1 + count), which dampens spikes. Each sensor has a profile with a value for
every weekday and weekend hour, and a monthly or daily offset shifts the whole profile. Fitting needs only grouped sums,
so no task ever holds a sensor's full history.
"""

from collections.abc import Iterable
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    log1p,
    map_from_entries,
    rint,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.arithmetic import percent
from footfall.functions.dates import HOURS_PER_DAY, to_month_index
from footfall.functions.literals import lookup_by_dense_key
from footfall.functions.periods import DateRanges
from footfall.operators.joins import skew_safe_join, materialize_and_join, with_location
from footfall.operators.prepare import filter_valid_hourly_readings
from footfall.operators.repeats import distinct_records
from footfall.sources.scratch import materialize

_RECENT_MONTHS = 3
# Gaussian kernel bandwidth: a month whose network level is this far (about 20%) from the recent level has weight 0.6.
_SIMILAR_LEVEL = 0.2
_MIN_WEIGHT = 0.001
# Shrinks a daily offset towards its prior, with the weight of one extra typical reading of about 25 people.
_DAY_PRIOR_WEIGHT = 5.0
_SPIKE_FACTOR = 10


def forecast(
    readings_df: DataFrame, cutoff_date: date, min_records: int = 168
) -> DataFrame:
    """Forecast records from ``cutoff_date`` onwards, for sensors with at least ``min_records`` earlier records.

    Assumes the network stays at the level of its last three months. Profiles are weighted towards months with a similar
    level, so that lockdown patterns do not distort a forecast for a normal period.
    """
    records_df = _prepare_records(readings_df.filter(col("hourly_counts") >= 0))
    is_training = col("calendar_date") < cutoff_date
    levels = _compute_monthly_levels(records_df.filter(is_training))
    recent_level = fmean(
        [levels[month] for month in sorted(levels)[-_RECENT_MONTHS:]] or [0.0]
    )
    offsets = {month: level - recent_level for month, level in levels.items()}
    offset = lookup_by_dense_key(offsets, col("month"))
    weight = exp(-((offset / _SIMILAR_LEVEL) ** 2) / 2) + _MIN_WEIGHT

    profiles_df = _build_sensor_profiles(
        records_df.filter(is_training), offset, weight
    ).filter(col("training_records") >= min_records)
    return materialize_and_join(
        records_df.filter(~is_training), profiles_df, ["sensor_id"]
    ).select(
        "record_id",
        "sensor_id",
        "hour_start",
        col("hourly_counts").alias("actual_count"),
        "baseline_count",
        _from_log_count(_lookup_profile_value()).alias("predicted_count"),
    )


def impute(readings_df: DataFrame, is_holdout: Column) -> DataFrame:
    """Estimate counts for ``faulty`` records (null or negative count) and valid records selected as ``holdout``.

    Both are excluded from training, so the holdout error estimates the error on faulty records. Each estimate is the
    sensor's profile, offset by the same device's residuals over the rest of that day. This also distinguishes a sensor's
    high- and low-traffic gates. For a device with few readings that day, the offset shrinks towards its sensor's.
    """
    role = when(~coalesce(col("hourly_counts") >= 0, lit(False)), "faulty").when(
        is_holdout, "holdout"
    )
    records_df = _prepare_records(
        readings_df, xxhash64("sensor_name").alias("device")
    ).withColumn("role", role)
    profiles_df = materialize(
        _build_sensor_profiles(
            records_df.filter(isnull("role")), offset=lit(0.0), weight=lit(1.0)
        )
    )
    expected_df = skew_safe_join(records_df, profiles_df, ["sensor_id"]).withColumn(
        "usual", _lookup_profile_value()
    )

    # Give high-traffic hours more weight, because the logarithm of a low count is mostly noise.
    weight = exp(col("usual") / 2)
    residual_aggs = F.sum(weight * (_log_count() - col("usual"))).alias(
        "excess"
    ), F.sum(weight).alias("weight")
    sensor_day_keys = ["sensor_id", "calendar_date"]
    device_day_keys = ["sensor_id", "device", "calendar_date"]
    device_residuals_df = materialize(
        expected_df.filter(isnull("role")).groupBy(*device_day_keys).agg(*residual_aggs)
    )
    sensor_offset = F.sum("excess") / (F.sum("weight") + _DAY_PRIOR_WEIGHT)
    sensor_offsets_df = device_residuals_df.groupBy(*sensor_day_keys).agg(
        sensor_offset.alias("sensor_shift")
    )

    targets_df = materialize_and_join(
        expected_df.filter(isnotnull("role")),
        sensor_offsets_df,
        sensor_day_keys,
        "left",
    )
    prior = _DAY_PRIOR_WEIGHT * zeroifnull("sensor_shift")
    daily_offset = (zeroifnull("excess") + prior) / (
        zeroifnull("weight") + _DAY_PRIOR_WEIGHT
    )
    return skew_safe_join(
        targets_df, device_residuals_df, device_day_keys, "left"
    ).select(
        "record_id",
        "sensor_id",
        "role",
        "hourly_counts",
        "baseline_count",
        _from_log_count(col("usual") + daily_offset).alias("estimated_count"),
    )


def estimate_counterfactual(
    readings_df: DataFrame, sensors_df: DataFrame, lockdowns: DateRanges
) -> DataFrame:
    """Compare each location's traffic during ``lockdowns`` with the traffic expected in those hours without them.

    The model is fitted on pre-lockdown data only and combines the sensor's profile with the network's monthly
    seasonality and year-over-year trend. Expected counts are scaled to reproduce the sensor's pre-lockdown total, and
    are null for locations with no pre-lockdown counts.

    ``actual_counts`` sums the deduplicated whole-hour records with a non-negative count. Counts over ten times their
    expected value are suspected faults: they stay in that sum, are also reported in ``spike_records`` and
    ``spike_counts``, and are excluded from the scale factor and ``percent_lost_without_spikes``.
    """
    date_time, month, is_pre_lockdown, expected = map(
        col, ("date_time", "month", "is_earlier", "expected")
    )
    relevant_df = readings_df.filter(
        (col("hourly_counts") >= 0)
        & (lockdowns.before(date_time) | lockdowns.during(date_time))
    )
    records_df = _prepare_records(
        relevant_df, lockdowns.before(date_time).alias("is_earlier")
    )
    levels = _compute_monthly_levels(records_df.filter(is_pre_lockdown))
    profiles_df = _build_sensor_profiles(
        records_df.filter(is_pre_lockdown),
        lookup_by_dense_key(levels, month),
        weight=lit(1.0),
    )

    expected_df = materialize_and_join(
        records_df, profiles_df, ["sensor_id"], "left"
    ).withColumn(
        "expected",
        when(
            isnotnull("level"),
            _from_log_count(
                _lookup_profile_value() + _extrapolate_level(levels, month)
            ),
        ),
    )
    is_spike = col("hourly_counts") > _SPIKE_FACTOR * (expected + 1)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    is_training = is_pre_lockdown & ~is_spike
    is_valid_lockdown = ~is_pre_lockdown & ~is_spike
    scale = try_divide(
        sum_if("hourly_counts", is_training), sum_if("expected", is_training)
    )
    totals_df = expected_df.groupBy("sensor_id").agg(
        count_if(~is_pre_lockdown).alias("lockdown_records"),
        count_if(~is_pre_lockdown & is_spike).alias("spike_records"),
        zeroifnull(sum_if("hourly_counts", ~is_pre_lockdown & is_spike)).alias(
            "spike_counts"
        ),
        sum_if("hourly_counts", ~is_pre_lockdown).alias("actual_counts"),
        (zeroifnull(scale) * sum_if("expected", ~is_pre_lockdown)).alias(
            "expected_counts"
        ),
        (
            100
            - percent(
                sum_if("hourly_counts", is_valid_lockdown),
                scale * sum_if("expected", is_valid_lockdown),
            )
        ).alias("sound_loss"),
    )
    lost_counts = col("expected_counts") - col("actual_counts")
    losses_df = totals_df.withColumns(
        {
            "lost_counts": lost_counts,
            "percent_lost": percent(lost_counts, "expected_counts"),
        }
    )
    losses_df = losses_df.withColumn(
        "percent_lost_without_spikes", col("sound_loss")
    ).drop("sound_loss")
    return with_location(
        losses_df.filter(col("lockdown_records") > 0),
        sensors_df,
        ["sensor_description"],
    )


def mean_absolute_errors(
    estimates_df: DataFrame, actual_col: str, estimated_col: str
) -> DataFrame:
    """Return one row with the mean absolute errors of the model and ``baseline_count``, and their ratio."""
    model_mae, baseline_mae = (
        avg(F.abs(col(name) - col(actual_col)))
        for name in (estimated_col, "baseline_count")
    )
    return estimates_df.agg(
        count("*").alias("records"),
        model_mae.alias("model_error"),
        baseline_mae.alias("baseline_error"),
        try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )


def _prepare_records(readings_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate the records that have a sensor and a whole-hour timestamp, and add calendar features.

    ``slot`` is the hour of the day, plus 24 on weekends.
    """
    valid_df = filter_valid_hourly_readings(readings_df).select(
        "record_id", "sensor_id", "hour_start", "hourly_counts", *extra_cols
    )
    records_df = distinct_records(valid_df, among=readings_df)
    day = to_date("hour_start")
    slot = hour("hour_start") + when(weekday(day) >= 5, HOURS_PER_DAY).otherwise(0)
    features_df = records_df.withColumns(
        {"calendar_date": day, "month": to_month_index(day), "slot": slot}
    )
    return materialize(features_df, compact=True)


def _compute_monthly_levels(records_df: DataFrame) -> dict[int, float]:
    """Map each month index to the sensors' average deviation from their own overall mean log count."""
    monthly_df = records_df.groupBy("sensor_id", "month").agg(
        F.sum(_log_count()).alias("summed"), count("*").alias("records")
    )
    sensor_window = Window.partitionBy("sensor_id")
    deviation = col("summed") / col("records") - F.sum("summed").over(
        sensor_window
    ) / F.sum("records").over(sensor_window)
    return dict(
        monthly_df.withColumn("level", deviation)
        .groupBy("month")
        .agg(avg("level"))
        .collect()
    )


def _extrapolate_level(levels: dict[int, float], target_month: Column) -> Column:
    """Extrapolate the level at a month index from the seasonality and yearly trend of ``levels``."""
    yearly_changes = [
        levels[month + 12] - level
        for month, level in levels.items()
        if month + 12 in levels
    ]
    slope = median(yearly_changes or [0.0]) / 12
    origin = min(levels, default=0)
    detrended = {
        month: level - slope * (month - origin) for month, level in levels.items()
    }

    def mean_detrended_level(months: Iterable[int]) -> float:
        return fmean(
            [detrended[month] for month in months] or list(detrended.values()) or [0.0]
        )

    seasonal_levels = {
        season: mean_detrended_level(
            month for month in detrended if month % 12 == season
        )
        for season in range(12)
    }
    return lookup_by_dense_key(seasonal_levels, target_month % 12) + slope * (
        target_month - origin
    )


def _build_sensor_profiles(
    records_df: DataFrame, offset: Column, weight: Column
) -> DataFrame:
    """Compute each sensor's weighted mean of log count minus ``offset``, by slot (``profile``) and overall (``level``)."""
    slot_totals_df = records_df.groupBy("sensor_id", "slot").agg(
        count("*").alias("records"),
        F.sum(col("hourly_counts").cast("double")).alias("counted"),
        F.sum(weight * (_log_count() - offset)).alias("summed"),
        F.sum(weight).alias("weight"),
    )
    return slot_totals_df.groupBy("sensor_id").agg(
        F.sum("records").alias("training_records"),
        (F.sum("counted") / F.sum("records")).alias("baseline_count"),
        (F.sum("summed") / F.sum("weight")).alias("level"),
        map_from_entries(
            collect_list(struct("slot", col("summed") / col("weight")))
        ).alias("profile"),
    )


def _lookup_profile_value() -> Column:
    """Look up the row's slot in the profile, falling back to the same hour of the other day type, then ``level``."""
    profile, slot = col("profile"), col("slot")
    return coalesce(
        profile[slot], profile[(slot + HOURS_PER_DAY) % (2 * HOURS_PER_DAY)], "level"
    )


def _log_count() -> Column:
    return log1p("hourly_counts")


def _from_log_count(log_count: Column) -> Column:
    """Convert a log count back to a count, rounded to three decimals to hide differences from summation order."""
    return rint(greatest(expm1(log_count), lit(0.0)) * 1000) / 1000

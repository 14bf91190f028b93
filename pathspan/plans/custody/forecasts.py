"""Short-term population forecasts by court and long-term bed capacity projections."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, min_date_sentinel
from pathspan.operators.intervals import clip_ranges, daily_totals, explode_days
from pathspan.plans.custody.bookings import aggregate_bookings, aggregate_court_bookings
from pathspan.plans.custody.population import peak_occupancy
from pathspan.workspace import checkpoint

# The full history is weighted with exponential decay: an observation this old has half the weight
# of the latest one.
_HALF_LIFE_DAYS = 90
_HALF_LIFE_MONTHS = 12

# Trend damping: each day or year retains this fraction of the previous period's growth.
_DAILY_DAMPING = 0.97
_YEARLY_DAMPING = 0.8

# Projected metrics: admissions, length of stay, and the margin of peak over average population.
_TRENDS = ("admissions", "stay", "margin")

# Z-score for a two-sided 90% prediction interval.
_INTERVAL_Z_SCORE = 1.645


def forecast_population(
    stays: DataFrame, as_of: datetime, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return each court's daily ``forecast`` and ``actual`` population after ``cutoff_date``.

    The forecast is the sum of the last observed week's level, a damped trend and a day-of-week
    effect. The trend and day-of-week effect are fitted on the court's full daily history through
    ``cutoff_date``.
    """
    period = Period(
        min_date_sentinel(), F.lit(cutoff_date + timedelta(days=horizon_days))
    )
    by_date_range = aggregate_court_bookings(stays, as_of).groupBy(
        "court", "first_day", "last_day"
    )
    ranges = checkpoint(by_date_range.agg(F.count("*").alias("actual")))
    # New courts were empty before, so zero-pad them to the two weeks needed to fit every weekday.
    history_start = F.least(F.min("first_day"), F.lit(cutoff_date - timedelta(days=13)))
    courts = ranges.filter(F.col("first_day") <= cutoff_date).groupBy("court")
    courts = courts.agg(history_start.alias("first_day"), period.last.alias("last_day"))
    daily_counts = daily_totals(
        clip_ranges(ranges, period), ["court"], ["actual"], "census_date"
    )
    date_spine = explode_days(courts, "census_date")
    series = date_spine.join(daily_counts, ["court", "census_date"], "left").fillna(0)

    days_ahead = F.datediff("census_date", F.lit(cutoff_date))
    observed = F.when(days_ahead <= 0, F.col("actual"))
    court_window = Window.partitionBy("court")
    centered_window = court_window.orderBy("census_date").rowsBetween(-3, 3)
    weight = F.pow(F.lit(2.0), days_ahead / _HALF_LIFE_DAYS)

    def weighted_mean(value: Column, window: WindowSpec = court_window) -> Column:
        sample_weight = F.when((days_ahead <= 0) & value.isNotNull(), weight)
        return F.sum(sample_weight * value).over(window) / F.sum(sample_weight).over(
            window
        )

    moving_avg = F.when(
        F.count(observed).over(centered_window) == 7,
        F.avg(observed).over(centered_window),
    )
    covariance = weighted_mean(days_ahead * observed) - weighted_mean(
        days_ahead
    ) * weighted_mean(observed)
    fitted = series.withColumns(
        {
            "level": F.avg(F.when(days_ahead > -7, observed)).over(court_window),
            "slope": covariance
            / (weighted_mean(days_ahead**2) - weighted_mean(days_ahead) ** 2),
            "above_week": observed - moving_avg,
        }
    )
    weekday_effect = weighted_mean(
        F.col("above_week"), Window.partitionBy("court", F.weekday("census_date"))
    )
    # The level is centered on the last observed week, three days before the cutoff.
    damped_steps = (1 - F.pow(F.lit(_DAILY_DAMPING), days_ahead + 3)) / (
        1 - _DAILY_DAMPING
    )
    forecast = F.greatest(
        F.col("level") + F.col("slope") * damped_steps + weekday_effect, F.lit(0.0)
    )
    predictions = fitted.withColumn("forecast", forecast).filter(days_ahead > 0)
    return predictions.select("court", "census_date", "actual", "forecast")


def project_bed_need(
    stays: DataFrame, segments: DataFrame, as_of: datetime, horizon_years: int = 10
) -> DataFrame:
    """Project yearly bed demand, with a 90% prediction interval from ``beds_low`` to ``beds_high``.

    Average population is admissions times mean length of stay, and bed demand is that population
    times a peaking factor. All three inputs use the last twelve complete months as their baseline.
    Each then follows the weighted median of its monthly year-over-year changes, which removes
    seasonality. Recent and high-volume months get more weight. The interval is derived from the
    spread of those changes, so it does not account for changes in law or policy.
    """
    current_month = F.lit(as_of.date().replace(day=1))
    baseline = _compute_baseline(
        _compute_monthly_usage(stays, segments, as_of), current_month
    )
    years_ahead = F.col("years_ahead")
    damped_steps = (1 - F.pow(F.lit(_YEARLY_DAMPING), years_ahead)) / (
        1 - _YEARLY_DAMPING
    )
    admissions_growth, stay_growth, margin_growth = (
        F.exp(F.col(f"{name}_trend") * damped_steps) for name in _TRENDS
    )
    population = F.col("population") * admissions_growth * stay_growth
    baseline_peaking_factor = F.col("peak") / F.col("population")
    peaking_factor = 1 + (baseline_peaking_factor - 1) * margin_growth
    # Combine yearly variation around the trend with the estimation error of the trend itself.
    interval_factor = F.exp(
        _INTERVAL_Z_SCORE
        * F.col("spread")
        * F.sqrt(years_ahead + damped_steps**2 / F.col("samples"))
    )
    bed_estimates = {
        "beds_low": population
        / interval_factor
        * F.least(peaking_factor, baseline_peaking_factor),
        "beds": population * peaking_factor,
        "beds_high": population
        * interval_factor
        * F.greatest(peaking_factor, baseline_peaking_factor),
    }
    return baseline.withColumn(
        "years_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_years)))
    ).select(
        years_ahead,
        F.add_months(current_month, (years_ahead - 1) * 12).alias("year_start"),
        (F.col("daily_admissions") * 365.25 * admissions_growth).alias("admissions"),
        (F.col("population") / F.col("daily_admissions") * stay_growth).alias(
            "mean_stay_days"
        ),
        population.alias("average_population"),
        peaking_factor.alias("peaking_factor"),
        *[
            F.ceil(F.round(estimate, 6)).alias(name)
            for name, estimate in bed_estimates.items()
        ],
    )


def _compute_baseline(monthly_usage: DataFrame, current_month: Column) -> DataFrame:
    """Return one row of trailing twelve-month levels and their annual log growth rates."""
    days_in_month = F.day(F.last_day("month_start"))
    margin = F.try_divide("peak", F.col("bed_days") / days_in_month) - 1
    admission_rate = F.col("admissions") / days_in_month

    def lag_one_year(value: Column | str) -> Column:
        same_month_window = Window.partitionBy(F.month("month_start")).orderBy(
            F.year("month_start")
        )
        return F.max(value).over(same_month_window.rangeBetween(-1, -1))

    comparisons = zip(
        _TRENDS,
        (admission_rate, "stay_now", margin),
        (admission_rate, "stay_a_year_ago", margin),
    )
    yoy_changes = {
        f"{name}_change": F.log(current) - F.log(lag_one_year(prior))
        for name, current, prior in comparisons
    }
    age_months = F.months_between(current_month, "month_start")
    sample_size = F.least("admissions", lag_one_year("admissions"))
    weight = F.ceil(
        1000
        * F.zeroifnull(sample_size)
        * F.pow(F.lit(0.5), age_months / _HALF_LIFE_MONTHS)
    )

    def trailing_year_value(name: str) -> Column:
        return F.when(age_months <= 12, F.col(name))

    def weighted_quantile(value: Column | str, fraction: float) -> Column:
        return F.percentile(value, fraction, F.col("weight"))

    baseline_days = F.datediff(current_month, F.min(trailing_year_value("month_start")))
    log_growth = F.col("admissions_change") + F.coalesce("stay_change", F.lit(0.0))
    sample_weight = F.when(log_growth.isNotNull(), F.col("weight"))
    summary = monthly_usage.withColumns(yoy_changes | {"weight": weight}).agg(
        (F.sum(trailing_year_value("admissions")) / baseline_days).alias(
            "daily_admissions"
        ),
        (F.sum(trailing_year_value("bed_days")) / baseline_days).alias("population"),
        F.max(trailing_year_value("peak")).alias("peak"),
        # For a normal distribution, these quantiles are two standard deviations apart.
        (
            (weighted_quantile(log_growth, 0.84) - weighted_quantile(log_growth, 0.16))
            / 2
        ).alias("spread"),
        F.greatest(
            F.try_divide(F.sum(sample_weight) ** 2, F.sum(sample_weight**2)), F.lit(1)
        ).alias("samples"),
        *[
            weighted_quantile(f"{name}_change", 0.5).alias(f"{name}_trend")
            for name in _TRENDS
        ],
    )
    return summary.fillna(0).filter("daily_admissions > 0 AND population > 0")


def _compute_monthly_usage(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute admissions, mean length of stay, bed-nights and peak occupancy per complete month.

    Mean stay is total days served divided by releases, so open bookings contribute their days so
    far. It is also computed as of a year earlier, to compare cohorts with equal follow-up time.
    """

    def compute_mean_stay(cutoff_date: Column) -> Column:
        days_served = Period(
            F.col("first_day"), F.least("last_day", cutoff_date)
        ).days()
        is_released = ~F.col("is_open") & (F.col("last_day") <= cutoff_date)
        return F.try_divide(F.sum(days_served), F.count_if(is_released))

    as_of_date = F.lit(as_of.date())
    cohorts = aggregate_bookings(stays, as_of).groupBy(
        F.trunc("first_day", "month").alias("month_start")
    )
    monthly_admissions = cohorts.agg(
        F.count("*").alias("admissions"),
        compute_mean_stay(as_of_date).alias("stay_now"),
        compute_mean_stay(F.add_months(as_of_date, -12)).alias("stay_a_year_ago"),
    )
    daily_occupancy = peak_occupancy(segments, as_of)
    monthly_occupancy = daily_occupancy.groupBy(
        F.trunc("census_date", "month").alias("month_start")
    ).agg(F.sum("at_midnight").alias("bed_days"), F.max("peak").alias("peak"))
    monthly_usage = monthly_admissions.join(monthly_occupancy, "month_start", "full")
    return monthly_usage.filter(F.col("month_start") < F.trunc(as_of_date, "month"))

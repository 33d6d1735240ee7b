"""Forecast weekly earthquake counts per place as a constant background rate plus decaying aftershocks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.epoch import (
    MS_PER_DAY,
    timestamp_to_millis,
    timestamp_literal,
    to_millis,
)
from tremorlake.layers.models import filter_known_places
from tremorlake.storage.scratch import materialize

_WEEK = timedelta(days=7)
# Posterior mean of a Poisson rate after observing a count of 0, under Jeffreys' prior.
_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class RateModel:
    """A background rate estimated over `past_weeks`, plus aftershocks that decay by Omori's law, (days + c) ** -p."""

    past_weeks: int = 52
    omori_p: float = 1.1
    omori_c: float = 0.1

    def forecast(self, mart: DataFrame, origin: datetime, weeks: int = 4) -> DataFrame:
        """Forecast each of the `weeks` after `origin` for every place with a recorded earthquake.

        A sequence's productivity is estimated from its events to date, a better predictor than
        the main shock magnitude. Events after `origin` are ignored.
        """
        daily_counts = materialize(self._active_days(mart, origin))
        places = _find_latest_sequences(
            daily_counts.join(self._backgrounds(daily_counts), "place")
        )

        age = F.col("age")
        week = F.col("week")
        background = F.col("background")
        excess_events = F.greatest(F.col("n_since") - 1 - background * age, F.lit(0))
        elapsed_integral = self._decay(F.lit(0), F.greatest(age, F.lit(self.omori_c)))
        forecast_integral = self._decay(
            age + (week - 1) * _WEEK.days, age + week * _WEEK.days
        )
        forecasts = places.withColumn(
            "week", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(weeks)))
        ).select(
            "place",
            "week",
            _week_start(origin).alias("week_start"),
            (background * _WEEK.days).alias("background_events"),
            F.coalesce(
                excess_events * forecast_integral / elapsed_integral, F.lit(0.0)
            ).alias("aftershock_events"),
        )
        return forecasts.withColumn(
            "expected_events", F.col("background_events") + F.col("aftershock_events")
        )

    def backtest(
        self,
        historical_mart: DataFrame,
        current_mart: DataFrame,
        origin: datetime,
        weeks: int = 4,
    ) -> DataFrame:
        """Forecast from `historical_mart` and add each week's `observed_events` from `current_mart`.

        Places missing from the historical snapshot are included with an expected count of 0.
        """
        week = F.ceil(
            (timestamp_to_millis(F.col("time")) - to_millis(origin))
            / (_WEEK.days * MS_PER_DAY)
        ).alias("week")
        holdout = _filter_earthquakes(current_mart, origin + weeks * _WEEK).filter(
            F.col("time") > timestamp_literal(origin)
        )
        observed = holdout.groupBy("place", week).agg(
            F.count("*").alias("observed_events")
        )
        comparison = self.forecast(historical_mart, origin, weeks).join(
            observed, ["place", "week"], "full"
        )
        return comparison.withColumn("week_start", _week_start(origin)).fillna(0)

    def _active_days(self, mart: DataFrame, origin: datetime) -> DataFrame:
        """Return the event count `n` and main shock age per place and day.

        Days before the lookback window are grouped under a null `days_ago`.
        """
        age = (to_millis(origin) - timestamp_to_millis(F.col("time"))) / MS_PER_DAY
        days_ago = F.when(
            F.col("age") < self.past_weeks * _WEEK.days, F.floor("age")
        ).alias("days_ago")
        by_day = (
            _filter_earthquakes(mart, origin)
            .withColumn("age", age)
            .groupBy("place", days_ago)
        )
        main_shock_age = F.max_by("age", F.struct("mag", "age")).alias("main_shock_age")
        return by_day.agg(
            F.count("*").alias("n"), main_shock_age, F.max("age").alias("oldest")
        )

    def _backgrounds(self, daily_counts: DataFrame) -> DataFrame:
        """Estimate each place's daily background rate, capping weekly counts at the median plus Poisson noise.

        Inactive places fall back to their long-run rate, capped at the rate implied by an empty lookback window.
        """
        week = F.floor(F.col("days_ago") / _WEEK.days).alias("week")
        past_days = self.past_weeks * _WEEK.days
        weekly_counts = daily_counts.groupBy("place", week).agg(
            F.sum("n").alias("n"), F.max("oldest").alias("oldest")
        )
        recent_counts = F.collect_list(F.when(F.col("week").isNotNull(), F.col("n")))
        long_run_rate = (
            F.sum("n") / F.greatest(F.max("oldest"), F.lit(past_days))
        ).alias("long_run")
        places = weekly_counts.groupBy("place").agg(
            F.sort_array(recent_counts, asc=False).alias("busiest_first"), long_run_rate
        )

        median = F.coalesce(F.get("busiest_first", self.past_weeks // 2), F.lit(0))
        weekly_cap = median + 3 * F.sqrt(median + 1)
        capped_total = F.aggregate(
            "busiest_first", F.lit(0.0), lambda acc, n: acc + F.least(n, weekly_cap)
        )
        fallback_rate = F.least("long_run", F.lit(_PSEUDOCOUNT / past_days))
        return places.select(
            "place",
            F.greatest(capped_total / past_days, fallback_rate).alias("background"),
        )

    def _decay(self, from_day: Column, to_day: Column) -> Column:
        """Integrate Omori's law from `from_day` to `to_day`, measured in days since the main shock."""
        start = from_day + self.omori_c
        end = to_day + self.omori_c
        power = 1 - self.omori_p
        return (end**power - start**power) / power if power else F.log(end / start)


def _find_latest_sequences(daily_counts: DataFrame) -> DataFrame:
    """Return the `age` in days and event count `n_since` of each place's latest sequence, or nulls if it has none.

    A sequence starts on a day whose count is well above the background rate and more than twice
    the highest daily count of the preceding week.
    """
    n = F.col("n")
    background = F.col("background")
    place_window = Window.partitionBy("place")
    prior_week_max = F.coalesce(
        F.max(n).over(place_window.orderBy("days_ago").rangeBetween(1, _WEEK.days)),
        F.lit(0),
    )
    is_onset = (n > background + 4 * F.sqrt(background) + 2) & (n > 2 * prior_week_max)

    daily_counts = daily_counts.withColumn(
        "onset",
        F.when(is_onset & F.col("days_ago").isNotNull(), F.col("main_shock_age")),
    )
    daily_counts = daily_counts.withColumn("age", F.min("onset").over(place_window))
    n_since = F.sum(F.when(F.col("days_ago") <= F.col("age"), n)).alias("n_since")
    return daily_counts.groupBy("place", "background", "age").agg(n_since)


def _week_start(origin: datetime) -> Column:
    return F.timestamp_add("WEEK", F.col("week") - 1, timestamp_literal(origin))


def _filter_earthquakes(mart: DataFrame, end_time: datetime) -> DataFrame:
    return filter_known_places(
        mart.filter(
            (F.col("time") <= timestamp_literal(end_time))
            & (F.col("type") == "earthquake")
        )
    )

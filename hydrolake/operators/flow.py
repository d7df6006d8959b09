"""Discharge and level series of each station: gap-free flow, lasting shifts, and travel times between stations.

A station's series holds one value per time, so it is bounded by the length of the period however many
readings the station sends.  That makes it safe to hand whole series to a function where the work needs them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.geo import POINT, cubes_around, distance_km, located
from hydrolake.operators.models import rating_curve_fit, rating_pairs, with_depth
from hydrolake.operators.timeseries import MICROS_PER_HOUR, epoch_micros, level_rate_of_rise
from hydrolake.operators.versions import dealt, latest_version

PERIOD_START = dt.datetime(2025, 10, 6)
PERIOD_HOURS = 336
LONGEST_GAP_H = 6


def continuous_flow_series(levels: DataFrame, station: DataFrame, rules: DataFrame, quality_flag: DataFrame,
                           start: dt.datetime = PERIOD_START, hours: int = PERIOD_HOURS,
                           longest_gap: int = LONGEST_GAP_H) -> DataFrame:
    """One discharge per station and hour of the period, with its ``origin``.

    ``measured``: the latest usable reading's own discharge.  ``rated``: from its depth by the station's rating
    curve.  ``interpolated``: on the line between the nearest known hours, at most ``longest_gap`` hours apart
    from each other.  ``missing``: none of these, NULL.  Every station has exactly ``hours`` rows.
    """
    usable = quality_flag.where("usable_for_report").select("quality_code")
    end = start + dt.timedelta(hours=hours)
    # Whole hours of the period only: the station's other readings never enter the series.
    at_hour = levels.where((F.col("observed_at") >= start) & (F.col("observed_at") < end)
                           & (F.pmod(epoch_micros("observed_at") - epoch_micros(F.lit(start).cast("timestamp_ntz")), F.lit(MICROS_PER_HOUR)) == 0))
    slot = ["station_id", "observed_at"]
    readings = (latest_version(dealt(at_hour, slot), slot, "water_level_id").join(usable, "quality_code")
                .select("station_id", "observed_at", "water_level_m_msl", "discharge_cms"))
    curves = rating_curve_fit(levels, rules, quality_flag).select("station_id", "coef_a", "exponent_b")
    rated = (with_depth(readings.where("discharge_cms is null"), rules).join(curves, "station_id")
             .select("station_id", "observed_at", (F.col("coef_a") * F.pow(F.col("depth").cast("double"), "exponent_b")).alias("flow"),
                     F.lit("rated").alias("origin")))
    known = readings.where("discharge_cms is not null").select(
        "station_id", "observed_at", F.col("discharge_cms").cast("double").alias("flow"), F.lit("measured").alias("origin")).union(rated)
    slots = (station.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
             .withColumn("observed_at", F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))))
    series = dealt(dealt(slots, slot).join(known, slot, "left"), ["station_id"])
    in_order = Window.partitionBy("station_id").orderBy("hour")
    point = F.when(F.col("flow").isNotNull(), F.struct("hour", "flow"))
    series = series.withColumns({
        "before": F.last(point, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.first(point, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing)),
    })
    bridged = F.col("after.hour") - F.col("before.hour") - 1 <= longest_gap
    share = (F.col("hour") - F.col("before.hour")) / (F.col("after.hour") - F.col("before.hour"))
    line = F.col("before.flow") + (F.col("after.flow") - F.col("before.flow")) * share
    return series.select(
        "station_id", F.col("observed_at").alias("hour_start"),
        F.when(F.col("flow").isNotNull(), F.col("flow")).when(bridged, line).alias("discharge_cms"),
        F.when(F.col("flow").isNotNull(), F.col("origin")).when(bridged, "interpolated").otherwise("missing").alias("origin"))


# --- lasting shifts of the rating ---

LEAST_SEGMENT = 24
LEAST_SPREAD = 1e-9
TIE = 1e-9


def change_points(values: np.ndarray, least: int, price: float) -> list[int]:
    """Where each new segment begins in the cheapest split of ``values`` into segments of ``least`` values or more.

    A split costs the squared differences from each segment's mean plus ``price`` for every change.  Equal costs
    (within ``TIE``) go to fewer changes, then to earlier ones.  Beginnings that can no longer win are dropped, so
    the work stays near-linear in a series with changes and is at worst quadratic.
    """
    n = len(values)
    if n < 2 * least:
        return []
    sums = np.append(0.0, np.cumsum(values))
    squares = np.append(0.0, np.cumsum(values * values))
    best, changes = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0], split = -price, np.zeros(n + 1, np.int64)
    starts, until = np.zeros(1, np.int64), np.full(1, n + 1)

    def path(end: int) -> list[int]:
        found = []
        while end:
            end = int(split[end])
            found.append(end)
        return found[-2::-1]

    for end in range(least, n + 1):
        if end >= 2 * least:
            starts, until = np.append(starts, end - least), np.append(until, n + 1)
        held = until > end
        starts, until = starts[held], until[held]
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + np.maximum(spread, 0.0)
        slack = TIE * max(abs(cost.min() + price), abs(price))
        tied = np.flatnonzero(cost <= cost.min() + slack)
        fewest = changes[starts[tied]] + (starts[tied] > 0)
        tied = tied[fewest == fewest.min()]
        pick = min(tied, key=lambda i: [*path(int(starts[i])), int(starts[i])]) if len(tied) > 1 else tied[0]
        split[end], best[end] = starts[pick], cost[pick] + price
        changes[end] = changes[starts[pick]] + (starts[pick] > 0)
        # A start that is dearer than changing here stays dearer once a segment fits in between.
        lost = cost > best[end] + 2 * slack
        until[lost] = np.minimum(until[lost], end + least)
    return path(n)


def level_change_points(levels: DataFrame, rules: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Lasting jumps of a station's discharge at equal depth, as ``flow_ratio`` of after to before.

    The series are the residuals of the latest usable readings from the station's rating curve.  One change costs
    ``3 ln(n)`` times the curve's mean squared residual.
    """
    curves = rating_curve_fit(levels, rules, quality_flag).where(F.col("rmse_log") > LEAST_SPREAD)
    slot = ["station_id", "observed_at"]
    latest = latest_version(dealt(levels, slot), slot, "water_level_id")
    log = lambda c: F.ln(F.col(c).cast("double"))
    residual = log("discharge_cms") - F.ln("coef_a") - F.col("exponent_b") * log("depth")
    rows = (rating_pairs(latest, rules, quality_flag).join(curves, "station_id")
            .select("station_id", "observed_at", residual.alias("residual"), "rmse_log"))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("observed_at", ignore_index=True)
        values = series["residual"].to_numpy()
        price = 3 * np.log(len(values)) * series["rmse_log"].iloc[0] ** 2
        borders = [0, *change_points(values, LEAST_SEGMENT, price), len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(borders, borders[1:])])
        return pd.DataFrame({"station_id": series["station_id"].iloc[0], "changed_at": series["observed_at"].iloc[borders[1:-1]],
                             "flow_ratio": np.exp(np.diff(means))})

    return dealt(rows, ["station_id"]).groupBy("station_id").applyInPandas(shifts, "station_id long, changed_at timestamp_ntz, flow_ratio double")


# --- travel times ---

NEIGHBOURS = 3
LONGEST_DELAY_H = 24
LEAST_MATCHES = 72
_SIDES_KM = [float(2**i) for i in range(15)]  # the largest spans the globe


def nearest_neighbours(places: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``(station_id, neighbour_id, distance_km)``: each station's nearest others with the same ``basin_code``.

    Ties go to the smallest id, so of stations at one spot only the first ``count + 1`` can be anyone's neighbours.
    A station looks for them among cubes fitted to the density around it: the smallest cube that holds enough
    stations proves how far the last neighbour can be, and cubes twice as large then cover that distance.
    """
    spot = Window.partitionBy("basin_code", "lat", "lon").orderBy("station_id")
    eligible = places.withColumn("place", F.row_number().over(spot)).where(F.col("place") <= count + 1)
    cube_at = lambda side: F.struct(*[F.floor(F.col(c) / side).alias(c) for c in POINT])
    levels = F.posexplode(F.array(*[F.lit(s) for s in _SIDES_KM])).alias("level", "side")
    dealt = lambda df: df.select("*", levels).withColumn("cube", cube_at(F.col("side")))
    crowded = dealt(eligible).groupBy("basin_code", "level", "cube").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > count)
    last = len(_SIDES_KM) - 1
    fitted = (dealt(places).join(crowded, ["basin_code", "level", "cube"], "left")
              .groupBy("station_id", "basin_code", "lat", "lon", *POINT)
              .agg(F.least(F.coalesce(F.min(F.when(F.col("held").isNotNull(), F.col("level"))), F.lit(last)) + 1, F.lit(last)).alias("level")))
    around = (fitted.withColumn("side", F.get(F.array(*[F.lit(s) for s in _SIDES_KM]), F.col("level")))
              .select("station_id", "basin_code", "lat", "lon", "level", F.explode(cubes_around(cube_at(F.col("side")))).alias("cube")))
    others = dealt(eligible).select("basin_code", "level", "cube", F.col("station_id").alias("neighbour_id"),
                                    F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"))
    ranked = Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id")
    return (around.join(others, ["basin_code", "level", "cube"]).where("station_id <> neighbour_id")
            .select("station_id", "neighbour_id", distance_km("lat", "lon", "n_lat", "n_lon").alias("distance_km"))
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= count).drop("place"))


def best_delay(times: np.ndarray, rises: np.ndarray, other_times: np.ndarray, other_rises: np.ndarray) -> tuple[int, float, int] | None:
    """The delay in hours at which ``rises`` follow ``other_rises`` best, its correlation and number of matches.

    Rises are whole millimetres, so all sums are exact and a series that does not vary is told for sure.
    """
    delays = np.arange(-LONGEST_DELAY_H, LONGEST_DELAY_H + 1)
    wanted = times[None, :] - delays[:, None] * MICROS_PER_HOUR
    at = np.minimum(np.searchsorted(other_times, wanted), len(other_times) - 1)
    hit = other_times[at] == wanted
    x, y = np.where(hit, rises[None, :], 0), np.where(hit, other_rises[at], 0)
    n = hit.sum(axis=1)
    across = n * (x * y).sum(axis=1) - x.sum(axis=1) * y.sum(axis=1)
    vary_x, vary_y = (n * (v * v).sum(axis=1) - v.sum(axis=1) ** 2 for v in (x, y))
    counts = (n >= LEAST_MATCHES) & (vary_x > 0) & (vary_y > 0)
    if not counts.any():
        return None
    agreement = np.full(len(delays), -np.inf)
    agreement[counts] = across[counts] / (np.sqrt(vary_x[counts].astype(float)) * np.sqrt(vary_y[counts].astype(float)))
    tied = np.flatnonzero(agreement >= agreement.max() - TIE)
    pick = min(tied, key=lambda i: (abs(delays[i]), -delays[i]))
    return int(delays[pick]), float(agreement[pick]), int(n[pick])


def flood_wave_travel_time(levels: DataFrame, station: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Hours by which each station's rises follow those of its nearest neighbours in the basin.

    A positive delay means that the wave reaches the neighbour first.  Each series is shuffled once per pair it
    takes part in, and all delays of a pair are tried at once where both series meet.
    """
    rises = level_rate_of_rise(levels, quality_flag).where("rise_m is not null and station_id is not null")
    series = rises.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct(
        epoch_micros("observed_at").alias("t"), (F.col("rise_m") * 1000).cast("long").alias("rise")))).alias("s"))
    series = series.select("station_id", F.col("s.t").alias("times"), F.col("s.rise").alias("rises"))
    places = located(station, "basin_code").where("basin_code is not null").join(rises.select("station_id").distinct(), "station_id")
    pairs = (nearest_neighbours(places).join(series, "station_id")
             .join(series.toDF("neighbour_id", "other_times", "other_rises"), "neighbour_id"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [best_delay(*row) for row in zip(*(frame[c] for c in ("times", "rises", "other_times", "other_rises")))]
            kept = [i for i, f in enumerate(found) if f]
            delays = pd.DataFrame([found[i] for i in kept], columns=["delay_hours", "correlation", "matches"])
            yield pd.concat([frame[["station_id", "neighbour_id", "distance_km"]].iloc[kept].reset_index(drop=True), delays], axis=1)

    return pairs.mapInPandas(compare, "station_id long, neighbour_id long, distance_km double, delay_hours int, correlation double, matches long")

"""Statistical models per station: rating curves, daily-pattern clusters and level forecasts.

Fits are closed-form least squares from built-in aggregates (``covar_pop``,
``var_pop``, ``avg``), which Spark combines map-side with numerically stable
updates; the k-means iteration keeps only k centroids on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import classify_situation, channel_capacity
from hydrolake.operators.joins import rule_in_force
from hydrolake.operators.rollup import hourly_rainfall
from hydrolake.operators.timeseries import rolling_rainfall_accumulation, usable_latest_levels
from hydrolake.operators.versions import dealt

MIN_RATING_PAIRS = 24
PROFILE_HOURS = 24
MAX_CLUSTERS = 8


def with_depth(levels: DataFrame, rules: DataFrame) -> DataFrame:
    """``levels`` whose time is covered by exactly one distinct rule, with the ``depth`` above its bed.

    Levels at or below the bed, and those of a rule without a bed, have no row.
    """
    keys = levels.select("station_id", "observed_at").distinct()
    r = rules.distinct().select(F.col("station_id").alias("r_station"), "effective_from", "effective_to",
                                "riverbed_level_m_msl")
    matched = (keys.join(r, (F.col("station_id") == F.col("r_station")) & rule_in_force(F.col("observed_at")))
               .groupBy("station_id", "observed_at")
               .agg(F.count(F.lit(1)).alias("_rules"), F.max("riverbed_level_m_msl").alias("bed"))
               .where((F.col("_rules") == 1) & F.col("bed").isNotNull()))
    return (levels.join(matched, ["station_id", "observed_at"])
            .where(F.col("bed") < F.col("water_level_m_msl"))
            .select(*levels.columns, (F.col("water_level_m_msl") - F.col("bed")).alias("depth")))


def rating_pairs(levels: DataFrame, rules: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Usable (depth, discharge) pairs whose time is covered by exactly one distinct rule."""
    usable = quality_flag.where(F.col("usable_for_report")).select("quality_code")
    lv = (levels.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()
                       & F.col("water_level_m_msl").isNotNull() & (F.col("discharge_cms") > 0))
          .join(usable, "quality_code")
          .select("station_id", "observed_at", "water_level_m_msl", "discharge_cms"))
    return with_depth(lv, rules).select("station_id", "observed_at", "depth", "discharge_cms")


def rating_curve_fit(levels: DataFrame, rules: DataFrame, quality_flag: DataFrame,
                     min_pairs: int = MIN_RATING_PAIRS) -> DataFrame:
    """Per station, ``discharge = a * depth ** b`` fitted by least squares in log-log space."""
    pairs = rating_pairs(dealt(levels, ["station_id", "observed_at"]), rules, quality_flag).select(
        "station_id", "depth", F.ln(F.col("depth").cast("double")).alias("x"),
        F.ln(F.col("discharge_cms").cast("double")).alias("y"))
    stats = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("depth").alias("_depths"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"))
    b = F.col("cxy") / F.col("vx")
    return (stats.where((F.col("pairs") >= min_pairs) & (F.col("_depths") >= 2))
            .select("station_id", "pairs", b.alias("exponent_b"), "mx", "my", "vy", "cxy")
            .select("station_id", "pairs",
                    F.exp(F.col("my") - F.col("exponent_b") * F.col("mx")).alias("coef_a"), "exponent_b",
                    F.sqrt(F.greatest(F.col("vy") - F.col("exponent_b") * F.col("cxy"), F.lit(0.0))).alias("rmse_log")))


# --- daily capacity profiles and k-means ---


def capacity_profiles(report: DataFrame) -> DataFrame:
    """Per station, the 24 mean capacity percents by hour of day; stations missing an hour are left out."""
    per_hour = (report.where(F.col("channel_capacity_percent").isNotNull())
                .groupBy("station_code", F.hour("report_hour").alias("h"))
                .agg(F.avg(F.col("channel_capacity_percent").cast("double")).alias("v")))
    return (per_hour.groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("_hours"), F.sort_array(F.collect_list(F.struct("h", "v"))).alias("_p"))
            .where(F.col("_hours") == PROFILE_HOURS)
            .select("station_code", F.transform("_p", lambda s: s["v"]).alias("x")))


def _sq_distance(x: Column, centroid: list[float]) -> Column:
    c = F.array(*[F.lit(float(v)) for v in centroid])
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def _assign(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Each station's nearest centroid; on a tie it stays in the ``cluster`` it has, if any."""
    distances = F.array(*[_sq_distance(F.col("x"), c) for c in centroids])
    own = F.get("_all", F.col("cluster"))
    nearest = (F.array_position("_all", F.array_min("_all")) - 1).cast("int")
    stays = F.coalesce(own <= F.array_min("_all") * (1 + 1e-12), F.lit(False))
    return (points.withColumn("_all", distances)
            .withColumn("_next", F.when(stays, F.col("cluster")).otherwise(nearest))
            .select("station_code", "x", F.col("_next").alias("cluster"), F.col("cluster").alias("previous"),
                    F.sqrt(F.get("_all", F.col("_next"))).alias("distance")))


def _fill_empty(assigned: DataFrame, empty: list[int]) -> DataFrame:
    """Give each empty cluster a station of its own, the farthest from theirs that do not leave one empty."""
    nearest_first = Window.partitionBy("cluster").orderBy("distance", "station_code")
    donors = (assigned.withColumn("_place", F.row_number().over(nearest_first)).where("_place > 1")
              .orderBy(F.desc("distance"), "station_code").limit(len(empty)).select("station_code").collect())
    moved = F.create_map(*[F.lit(v) for row, c in zip(donors, empty) for v in (row.station_code, c)])
    return assigned.withColumn("cluster", F.coalesce(moved[F.col("station_code")], "cluster"))


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = (assigned.select("cluster", F.posexplode("x").alias("i", "v"))
            .groupBy("cluster", "i").agg(F.avg("v").alias("m")).collect())
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r.cluster, [0.0] * PROFILE_HOURS)[r.i] = r.m
    return out


def _farthest_first(points: DataFrame, k: int) -> list[list[float]]:
    """Deterministic farthest-point seeding: the first station by code, then repeatedly
    the station farthest from every centroid chosen so far."""
    first = points.orderBy("station_code").first()
    centroids = [list(first.x)]
    while len(centroids) < k:
        nearest = reduce(lambda a, b: F.least(a, b), [_sq_distance(F.col("x"), c) for c in centroids])
        far = points.select("x", nearest.alias("d"), "station_code").orderBy(F.desc("d"), "station_code").first()
        centroids.append(list(far.x))
    return centroids


def station_profile_clusters(report: DataFrame, max_k: int = MAX_CLUSTERS) -> DataFrame:
    """Cluster stations by daily capacity pattern into k = min(max_k, stations) groups.

    Lloyd iterations run until no station changes its cluster, a fixed point
    where each centroid is its members' mean and no other centroid is nearer.
    The sum of squares falls with every change, so the iteration ends.  An
    emptied cluster gets a station of its own, so all k clusters have members.
    Profiles are checkpointed to cut lineage between iterations; only the k
    centroids reach the driver.
    """
    points = capacity_profiles(report).withColumn("cluster", F.lit(None).cast("int")).checkpoint(eager=True)
    k = min(max_k, points.count())
    if k == 0:
        return points.select("station_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    assigned = _assign(points, _farthest_first(points, k)).checkpoint(eager=True)
    while True:
        means = _means(assigned)
        empty = [c for c in range(k) if c not in means]
        if empty:
            assigned = _fill_empty(assigned, empty).checkpoint(eager=True)
            means = _means(assigned)
        assigned = _assign(assigned, [means[c] for c in range(k)]).checkpoint(eager=True)
        if assigned.where("cluster <> previous").isEmpty():
            break
    return assigned.select("station_code", F.col("cluster").cast("int").alias("cluster"), "distance")


# --- level forecast ---

FORECAST_HORIZON_H = 3


def _solve3(s: dict[str, Column]) -> tuple[Column, Column, Column]:
    """Least squares for y = a + b r + c p from sums, by Cramer's rule on the normal equations."""
    n, sr, sp, srr, spp, srp, sy, sry, spy = (s[k] for k in ("n", "r", "p", "rr", "pp", "rp", "y", "ry", "py"))

    def det(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    d = det(n, sr, sp, sr, srr, srp, sp, srp, spp)
    da = det(sy, sr, sp, sry, srr, srp, spy, srp, spp)
    db = det(n, sy, sp, sr, sry, srp, sp, spy, spp)
    dc = det(n, sr, sy, sr, srr, sry, sp, srp, spy)
    ok = F.abs(d) > F.lit(1e-9)
    return (F.when(ok, da / d).otherwise(sy / n), F.when(ok, db / d).otherwise(F.lit(0.0)),
            F.when(ok, dc / d).otherwise(F.lit(0.0)))


def level_forecast(levels: DataFrame, rain: DataFrame, station: DataFrame, rules: DataFrame,
                   quality_flag: DataFrame, horizon_h: int = FORECAST_HORIZON_H) -> DataFrame:
    """Forecast each station's level and situation ``horizon_h`` hours after its latest reading.

    Per station, the change over the horizon is regressed on the last hour's
    rise and the trailing 3-hour rain (ordinary least squares from aggregated
    sums).  The forecast starts from the station's latest usable on-the-hour
    level; its situation uses the rule in force at the forecast hour.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    kept = (usable_latest_levels(levels, quality_flag, "water_level_m_msl")
            .where((F.minute("observed_at") == 0) & (F.second("observed_at") == 0))
            .select("station_id", "observed_at", F.col("water_level_m_msl").cast("double").alias("lv")))
    prev = kept.select("station_id", (F.col("observed_at") + hour).alias("observed_at"), F.col("lv").alias("lv_prev"))
    ahead = kept.select("station_id", (F.col("observed_at") - hour * horizon_h).alias("observed_at"),
                        F.col("lv").alias("lv_ahead"))
    rain3 = (rolling_rainfall_accumulation(hourly_rainfall(rain, quality_flag), (3,))
             .select("station_id", F.col("report_hour").alias("observed_at"),
                     F.col("rain_3h_mm").cast("double").alias("rain3")))
    feats = (kept.join(prev, ["station_id", "observed_at"], "left")
             .join(rain3, ["station_id", "observed_at"], "left")
             .select("station_id", "observed_at", "lv",
                     F.coalesce(F.col("lv") - F.col("lv_prev"), F.lit(0.0)).alias("r"),
                     F.coalesce(F.col("rain3"), F.lit(0.0)).alias("p")))
    train = feats.join(ahead, ["station_id", "observed_at"]).select(
        "station_id", "r", "p", (F.col("lv_ahead") - F.col("lv")).alias("y"))
    sums = train.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("r").alias("r"), F.sum("p").alias("p"),
        F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("p") * F.col("p")).alias("pp"),
        F.sum(F.col("r") * F.col("p")).alias("rp"), F.sum("y").alias("y"),
        F.sum(F.col("r") * F.col("y")).alias("ry"), F.sum(F.col("p") * F.col("y")).alias("py"))
    a, b, c = _solve3({k: F.col(k) for k in ("n", "r", "p", "rr", "pp", "rp", "y", "ry", "py")})
    coef = sums.select("station_id", F.col("n").cast("long").alias("training_pairs"),
                       a.alias("a"), b.alias("b"), c.alias("c"))
    fit_err = (train.join(coef, "station_id")
               .groupBy("station_id")
               .agg(F.sqrt(F.avg(F.pow(F.col("y") - (F.col("a") + F.col("b") * F.col("r") + F.col("c") * F.col("p")),
                                       2))).alias("rmse_m")))
    latest = (feats.groupBy("station_id").agg(F.max(F.struct("observed_at", "lv", "r", "p")).alias("l"))
              .select("station_id", F.col("l.observed_at").alias("issued_at"), F.col("l.lv").alias("level_now"),
                      F.col("l.r").alias("r"), F.col("l.p").alias("p")))
    fc = (latest.join(coef, "station_id").join(fit_err, "station_id")
          .select("station_id", "issued_at", (F.col("issued_at") + hour * horizon_h).alias("forecast_hour"),
                  F.lit(horizon_h).alias("horizon_h"), "level_now",
                  (F.col("level_now") + F.col("a") + F.col("b") * F.col("r") + F.col("c") * F.col("p"))
                  .alias("forecast_level_m_msl"), "training_pairs", "rmse_m"))
    in_force = (fc.join(rules.distinct().withColumnRenamed("station_id", "r_station"),
                        (F.col("station_id") == F.col("r_station")) & rule_in_force(F.col("forecast_hour")), "left")
                .drop("r_station"))
    datum = station.select("station_id", "vertical_datum")
    level_dec = F.col("forecast_level_m_msl").cast(S.LEVEL)
    return (in_force.join(datum, "station_id", "left")
            .select("station_id", "issued_at", "forecast_hour", "horizon_h", "level_now", "forecast_level_m_msl",
                    channel_capacity(level_dec, "riverbed_level_m_msl", "bank_level_m_msl").alias("forecast_percent"),
                    F.when(F.col("bank_level_m_msl").isNotNull(),
                           classify_situation(F.lit(True), "vertical_datum", "vertical_datum", level_dec,
                                              "riverbed_level_m_msl", "bank_level_m_msl")).alias("forecast_situation"),
                    "training_pairs", "rmse_m"))

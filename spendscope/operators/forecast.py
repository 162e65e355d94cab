"""Trend forecasts, anomaly flags and growth figures for daily series.

Every operator takes a series ``(ds DATE, y)`` and optional key columns
``keys``. With keys, each key's series is handled on its own, so one job
forecasts every model, practice or user in parallel and no series ever mixes
with another. Without keys the whole input is one series of one row per day,
which is small by nature.

The forecasts group each series into one row holding its days in order (at
most one entry per calendar day) and fit the model with array functions on
that row: the input is read and shuffled once. Anomaly flags and growth
figures use windows partitioned by the keys.

Least squares are solved in closed form from population covariances, with
the day index centred first for numerical stability.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import round_half_even

FORECAST_COLUMNS = ("ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_forecast")
ANOMALY_COLUMNS = ("ds", "y", "rolling_mean", "rolling_std", "z_score", "is_anomaly", "anomaly_type")
GROWTH_COLUMNS = (
    "daily_avg_cost",
    "first_half_daily_avg",
    "second_half_daily_avg",
    "growth_rate_pct",
    "projected_monthly_cost",
    "weekly_avg_cost",
)

# Width of the forecast band in standard deviations of the residuals.
BAND_Z = 1.96


def _check_range(name: str, value: float, lo: float, hi: float) -> None:
    if not lo <= value <= hi:
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value}")


def _whole(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _points(series: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """One row per series: its days in order as an array, with day offsets.

    The series is grouped once by its keys; each key's list holds one entry
    per observed day, so its length is bounded by the calendar, not by the
    data behind the series. ``x`` counts calendar days from the first day
    (gaps count) and ``wd`` is the day of week (1 = Sunday).
    """
    point = F.struct(F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"))
    g = series.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("_pts"))
    g = g.where(F.size("_pts") >= min_rows)
    first = F.col("_pts")[0]["ds"]
    return g.select(
        *keys,
        F.size("_pts").cast("double").alias("_n"),
        first.alias("_first"),
        F.element_at("_pts", -1)["ds"].alias("_last"),
        F.transform(
            "_pts",
            lambda q: F.struct(
                q["ds"].alias("ds"),
                q["y"].alias("y"),
                F.datediff(q["ds"], first).cast("double").alias("x"),
                F.dayofweek(q["ds"]).alias("wd"),
            ),
        ).alias("_p"),
    )


def _sum(fn, points: str = "_p") -> Column:
    """Sum of ``fn(point)`` over the series' points."""
    return F.aggregate(points, F.lit(0.0), lambda acc, q: acc + fn(q))


def _mean(fn, points: str = "_p") -> Column:
    return _sum(fn, points) / F.col("_n")


def _band(fit: Column, sigma: Column) -> list[Column]:
    return [
        F.greatest(fit, F.lit(0.0)).alias("yhat"),
        F.greatest(fit - F.lit(BAND_Z) * sigma, F.lit(0.0)).alias("yhat_lower"),
        (fit + F.lit(BAND_Z) * sigma).alias("yhat_upper"),
    ]


def _rows(with_fit: DataFrame, keys: Sequence[str], fit_at, horizon: int) -> DataFrame:
    """Observed and future rows with their band, from per-series parameters.

    ``fit_at(x, wd)`` gives the fitted value at day offset ``x`` and weekday
    ``wd``. The residual spread is the population standard deviation of
    ``y - fit`` over the observed days.
    """
    # Each observed day's fit is computed once and reused for the residual
    # spread and the output rows.
    fitted = with_fit.withColumn(
        "_pf",
        F.transform(
            "_p",
            lambda q: F.struct(q["ds"].alias("ds"), q["y"].alias("y"), fit_at(q["x"], q["wd"]).alias("fit")),
        ),
    )

    def resid(q: Column) -> Column:
        return q["y"] - q["fit"]

    mean_r = _mean(resid, "_pf")
    sigma = F.sqrt(F.greatest(_mean(lambda q: resid(q) * resid(q), "_pf") - mean_r * mean_r, F.lit(0.0)))
    observed = F.transform(
        "_pf", lambda q: F.struct(q["ds"].alias("ds"), q["y"].alias("y"), q["fit"].alias("fit"), F.lit(False).alias("f"))
    )

    def future_point(i: Column) -> Column:
        day = F.date_add(F.col("_last"), i)
        x = F.datediff(day, F.col("_first")).cast("double")
        return F.struct(
            day.alias("ds"), F.lit(None).cast("double").alias("y"), fit_at(x, F.dayofweek(day)).alias("fit"),
            F.lit(True).alias("f"),
        )

    future = F.transform(F.sequence(F.lit(1), F.lit(horizon)), future_point)
    rows = fitted.select(*keys, sigma.alias("_sigma"), F.explode(F.concat(observed, future)).alias("_r"))
    return rows.select(
        *keys,
        F.col("_r.ds").alias("ds"),
        F.col("_r.y").alias("y"),
        *_band(F.col("_r.fit"), F.col("_sigma")),
        F.col("_r.f").alias("is_forecast"),
    )


def _polynomial_fit(points: DataFrame) -> tuple[DataFrame, Callable[[Column, Column], Column]]:
    """Least-squares trend: degree 1 below 20 days, degree 2 from 20 days.

    With ``u = x - mean(x)`` and ``v = u^2`` the normal equations are solved
    from population covariances ``a = cov(u,u)``, ``b = cov(u,v)``,
    ``c = cov(v,v)``, ``p = cov(u,y)``, ``q = cov(v,y)``.
    """
    s = points.withColumn("_mx", _mean(lambda q: q["x"]))

    def u(q: Column) -> Column:
        return q["x"] - F.col("_mx")

    s = s.withColumns(
        {
            "_mu": _mean(u),
            "_mv": _mean(lambda q: u(q) * u(q)),
            "_my": _mean(lambda q: q["y"]),
            "_muu": _mean(lambda q: u(q) * u(q)),
            "_muv": _mean(lambda q: u(q) * u(q) * u(q)),
            "_mvv": _mean(lambda q: u(q) * u(q) * u(q) * u(q)),
            "_muy": _mean(lambda q: u(q) * q["y"]),
            "_mvy": _mean(lambda q: u(q) * u(q) * q["y"]),
        }
    )
    c = F.col
    a = c("_muu") - c("_mu") * c("_mu")
    b = c("_muv") - c("_mu") * c("_mv")
    cc = c("_mvv") - c("_mv") * c("_mv")
    p = c("_muy") - c("_mu") * c("_my")
    q = c("_mvy") - c("_mv") * c("_my")
    det = a * cc - b * b
    quadratic = c("_n") >= 20
    s = s.withColumns(
        {
            "_b1": F.when(quadratic, F.try_divide(p * cc - q * b, det)).otherwise(F.try_divide(p, a)),
            "_b2": F.when(quadratic, F.try_divide(q * a - p * b, det)).otherwise(F.lit(0.0)),
        }
    )
    s = s.withColumn("_b0", c("_my") - c("_b1") * c("_mu") - c("_b2") * c("_mv"))

    def fit_at(x: Column, wd: Column) -> Column:
        d = x - c("_mx")
        return c("_b0") + c("_b1") * d + c("_b2") * d * d

    return s, fit_at


def _weekday_fit(points: DataFrame) -> tuple[DataFrame, Callable[[Column, Column], Column]]:
    """Trend plus weekday effects: one common slope over weekday-centred values.

    Per weekday ``w``: ``mx_w``, ``my_w`` are the means of ``x`` and ``y``;
    ``b = sum((x - mx_w)(y - my_w)) / sum((x - mx_w)^2)`` and the fit is
    ``my_w + b (x - mx_w)``. A weekday never observed uses the overall means.
    """
    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    per_weekday = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda w: F.aggregate(
            F.filter("_p", lambda q: q["wd"] == w),
            zero,
            lambda acc, q: F.struct(
                (acc["c"] + 1.0).alias("c"), (acc["sx"] + q["x"]).alias("sx"), (acc["sy"] + q["y"]).alias("sy")
            ),
        ),
    )
    s = points.withColumn("_wk", per_weekday).withColumns(
        {"_mx_all": _mean(lambda q: q["x"]), "_my_all": _mean(lambda q: q["y"])}
    )

    def mean_of(wd: Column, field: str, overall: str) -> Column:
        slot = F.element_at(F.col("_wk"), wd)
        return F.coalesce(F.try_divide(slot[field], F.when(slot["c"] > 0, slot["c"])), F.col(overall))

    def mx(wd: Column) -> Column:
        return mean_of(wd, "sx", "_mx_all")

    def my(wd: Column) -> Column:
        return mean_of(wd, "sy", "_my_all")

    s = s.withColumn(
        "_pc",
        F.transform(
            "_p",
            lambda q: F.struct((q["x"] - mx(q["wd"])).alias("dx"), (q["y"] - my(q["wd"])).alias("dy")),
        ),
    )
    s = s.withColumn(
        "_beta",
        F.try_divide(_sum(lambda q: q["dx"] * q["dy"], "_pc"), _sum(lambda q: q["dx"] * q["dx"], "_pc")),
    ).drop("_pc")

    def fit_at(x: Column, wd: Column) -> Column:
        return my(wd) + F.col("_beta") * (x - mx(wd))

    return s, fit_at


def _finish(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return df.select(*columns, *keys).orderBy(*keys, "ds")


def forecast_costs(series: DataFrame, horizon: int = 14, keys: Sequence[str] = ()) -> DataFrame:
    """Polynomial trend forecast with a 95% band for the next ``horizon`` days.

    Series with fewer than 7 rows give no rows. ``x`` counts calendar days
    from the first date, so gaps count. The band is ``fit +- 1.96 s`` with
    ``s`` the population standard deviation of the residuals; ``yhat`` and
    ``yhat_lower`` are floored at 0, ``yhat_upper`` is not. Each series is
    fitted inside one grouped row, so the input is read and shuffled once.
    """
    _check_range("horizon", horizon, 1, 60)
    keys = list(keys)
    fitted, fit_at = _polynomial_fit(_points(series, keys, 7))
    return _finish(_rows(fitted, keys, fit_at, horizon), FORECAST_COLUMNS, keys)


def seasonal_forecast(series: DataFrame, horizon: int = 14, keys: Sequence[str] = ()) -> DataFrame:
    """Trend plus weekday-effect forecast for the next ``horizon`` days.

    Per series: fewer than 7 rows give nothing, 7 to 13 rows fall back to
    :func:`forecast_costs`, and from 14 rows the fit is
    ``my_w + b * (x - mx_w)`` with weekday means ``mx_w, my_w`` and one slope
    ``b`` over all weekdays. A future weekday never observed uses the overall
    means. Band and floors follow :func:`forecast_costs`. Both models are
    evaluated on the same grouped rows; each series takes the one its length
    calls for.
    """
    _check_range("horizon", horizon, 1, 60)
    keys = list(keys)
    points = _points(series, keys, 7)
    trend, trend_at = _polynomial_fit(points)
    both, weekly_at = _weekday_fit(trend)

    def fit_at(x: Column, wd: Column) -> Column:
        return F.when(F.col("_n") >= 14, weekly_at(x, wd)).otherwise(trend_at(x, wd))

    return _finish(_rows(both, keys, fit_at, horizon), FORECAST_COLUMNS, keys)


def detect_anomalies(series: DataFrame, threshold: float = 2.0, keys: Sequence[str] = ()) -> DataFrame:
    """Centred 7-row z-scores of ``y`` and spike/drop flags beyond ``threshold``.

    The frame is up to three rows either side and the row itself (rows, not
    dates); the deviation is the sample one, floored at 0.001 inside the
    z-score only. Series with fewer than 7 rows give no rows.
    """
    _check_range("threshold", threshold, 1.0, 4.0)
    keys = list(keys)
    s = series.select(*keys, F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"))
    s = s.withColumn("_n", F.count(F.lit(1)).over(_whole(keys))).where(F.col("_n") >= 7)
    frame = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("ds").rowsBetween(-3, 3)
    s = s.withColumns({"rolling_mean": F.avg("y").over(frame), "rolling_std": F.stddev_samp("y").over(frame)})
    z = (F.col("y") - F.col("rolling_mean")) / F.greatest(F.col("rolling_std"), F.lit(0.001))
    kind = (
        F.when(F.col("z_score") > threshold, F.lit("spike"))
        .when(F.col("z_score") < -threshold, F.lit("drop"))
        .otherwise(F.lit("normal"))
    )
    s = s.withColumn("z_score", z).withColumn("anomaly_type", kind)
    s = s.withColumn("is_anomaly", F.col("anomaly_type") != F.lit("normal"))
    return _finish(s, ANOMALY_COLUMNS, keys)


def anomaly_details(anomalies: DataFrame) -> DataFrame:
    """Anomalous days only, figures to 2 dp (halves to even), with their count.

    The input holds one row per observed day, so counting the flagged rows in
    one window is small.
    """
    flagged = anomalies.where(F.col("is_anomaly"))
    return flagged.select(
        "ds",
        round_half_even("y", 2).alias("y"),
        round_half_even("rolling_mean", 2).alias("rolling_mean"),
        round_half_even("z_score", 2).alias("z_score"),
        "anomaly_type",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("anomaly_days"),
    ).orderBy("ds")


def usage_growth(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average daily value, half-over-half growth, monthly projection, weekly average.

    One row per series with at least 14 rows. The first half is the first
    ``floor(n/2)`` rows in date order. Growth uses the unrounded half means and
    a floor of 0.01 on the first. Weeks are ISO week numbers with the year
    ignored, so a series longer than a year folds its weeks together.
    """
    keys = list(keys)
    s = series.select(*keys, F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"))
    ordered = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("ds")
    s = s.withColumns({"_rn": F.row_number().over(ordered), "_n": F.count(F.lit(1)).over(_whole(keys))})
    first_half = F.col("_rn") <= F.floor(F.col("_n") / 2)
    g = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("y").alias("_mean"),
        F.avg(F.when(first_half, F.col("y"))).alias("_first"),
        F.avg(F.when(~first_half, F.col("y"))).alias("_second"),
        F.sum("y").alias("_sum"),
        F.countDistinct(F.weekofyear("ds")).alias("_weeks"),
    )
    g = g.where(F.col("_n") >= 14)
    growth = F.lit(100.0) * (F.col("_second") - F.col("_first")) / F.greatest(F.lit(0.01), F.col("_first"))
    return g.select(
        round_half_even("_mean", 2).alias("daily_avg_cost"),
        round_half_even("_first", 2).alias("first_half_daily_avg"),
        round_half_even("_second", 2).alias("second_half_daily_avg"),
        round_half_even(growth, 1).alias("growth_rate_pct"),
        round_half_even(F.lit(30.0) * F.col("_mean"), 2).alias("projected_monthly_cost"),
        round_half_even(F.col("_sum") / F.col("_weeks"), 2).alias("weekly_avg_cost"),
        *keys,
    )


# ---- reference SQL ---------------------------------------------------------
# The statements below restate the operators for DuckDB. A single series is
# given a constant key ``_k`` so that one text serves both forms.

_DAILY_COST_SERIES_SQL = """
SELECT 1 AS _k, CAST(timestamp AS DATE) AS ds,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,10))) AS DOUBLE) AS y
FROM request_facts GROUP BY 2
"""

_MODEL_COST_SERIES_SQL = """
SELECT model AS _k, CAST(timestamp AS DATE) AS ds,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,10))) AS DOUBLE) AS y
FROM request_facts GROUP BY 1, 2
"""

_PRACTICE_COST_SERIES_SQL = """
SELECT s.practice AS _k, CAST(r.timestamp AS DATE) AS ds,
       CAST(SUM(CAST(r.cost_usd AS DECIMAL(38,10))) AS DOUBLE) AS y
FROM request_facts r JOIN staff s ON r.user_email = s.email GROUP BY 1, 2
"""

_USER_COST_SERIES_SQL = """
SELECT user_email AS _k, CAST(timestamp AS DATE) AS ds,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,10))) AS DOUBLE) AS y
FROM request_facts GROUP BY 1, 2
"""


def _key_out(key: str | None) -> str:
    return f", _k AS {key}" if key else ""


def forecast_sql(series_sql: str, key: str | None, horizon: int = 14) -> str:
    """Polynomial trend forecast in SQL over a keyed series ``(_k, ds, y)``."""
    return f"""
WITH s AS ({series_sql}),
p0 AS (SELECT _k, COUNT(*) AS n, MIN(ds) AS first_ds, MAX(ds) AS last_ds FROM s GROUP BY _k),
x AS (SELECT s._k, s.ds, s.y, p0.n, p0.first_ds, p0.last_ds,
             CAST(date_diff('day', p0.first_ds, s.ds) AS DOUBLE) AS x
      FROM s JOIN p0 ON s._k = p0._k WHERE p0.n >= 7),
m AS (SELECT _k, AVG(x) AS mx FROM x GROUP BY _k),
uv AS (SELECT x.*, m.mx, x.x - m.mx AS u, (x.x - m.mx) * (x.x - m.mx) AS v FROM x JOIN m ON x._k = m._k),
c AS (SELECT _k, covar_pop(u, u) AS cuu, covar_pop(u, v) AS cuv, covar_pop(v, v) AS cvv,
             covar_pop(u, y) AS cuy, covar_pop(v, y) AS cvy, AVG(y) AS my, AVG(u) AS mu, AVG(v) AS mv,
             ANY_VALUE(n) AS n, ANY_VALUE(first_ds) AS first_ds, ANY_VALUE(last_ds) AS last_ds, ANY_VALUE(mx) AS mx
      FROM uv GROUP BY _k),
b AS (SELECT c.*,
             CASE WHEN n >= 20 THEN (cuy * cvv - cvy * cuv) / (cuu * cvv - cuv * cuv) ELSE cuy / cuu END AS b1,
             CASE WHEN n >= 20 THEN (cvy * cuu - cuy * cuv) / (cuu * cvv - cuv * cuv) ELSE 0.0 END AS b2
      FROM c),
co AS (SELECT b.*, my - b1 * mu - b2 * mv AS b0 FROM b),
fit AS (SELECT uv._k, uv.ds, uv.y, co.b0 + co.b1 * uv.u + co.b2 * uv.u * uv.u AS fit
        FROM uv JOIN co ON uv._k = co._k),
sg AS (SELECT _k, stddev_pop(y - fit) AS sigma FROM fit GROUP BY _k),
obs AS (SELECT fit._k, fit.ds, fit.y, fit.fit, sg.sigma, false AS is_forecast FROM fit JOIN sg ON fit._k = sg._k),
fut AS (SELECT co._k, CAST(co.last_ds + CAST(t.i AS INTEGER) AS DATE) AS ds, CAST(NULL AS DOUBLE) AS y,
               co.b0 + co.b1 * (CAST(date_diff('day', co.first_ds, co.last_ds) + t.i AS DOUBLE) - co.mx)
                     + co.b2 * (CAST(date_diff('day', co.first_ds, co.last_ds) + t.i AS DOUBLE) - co.mx)
                             * (CAST(date_diff('day', co.first_ds, co.last_ds) + t.i AS DOUBLE) - co.mx) AS fit,
               sg.sigma, true AS is_forecast
        FROM co JOIN sg ON co._k = sg._k CROSS JOIN range(1, {horizon + 1}) t(i)),
allrows AS (SELECT * FROM obs UNION ALL SELECT * FROM fut)
SELECT ds, y, greatest(fit, 0.0) AS yhat, greatest(fit - 1.96 * sigma, 0.0) AS yhat_lower,
       fit + 1.96 * sigma AS yhat_upper, is_forecast{_key_out(key)}
FROM allrows ORDER BY _k, ds
"""


def anomalies_sql(series_sql: str, key: str | None, threshold: float = 2.0) -> str:
    """Centred 7-row z-score flags in SQL over a keyed series ``(_k, ds, y)``."""
    return f"""
WITH s AS ({series_sql}),
n AS (SELECT _k, COUNT(*) AS n FROM s GROUP BY _k),
w AS (SELECT s._k, s.ds, s.y,
             AVG(s.y) OVER win AS rolling_mean, stddev_samp(s.y) OVER win AS rolling_std
      FROM s JOIN n ON s._k = n._k WHERE n.n >= 7
      WINDOW win AS (PARTITION BY s._k ORDER BY s.ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
z AS (SELECT w.*, (y - rolling_mean) / greatest(rolling_std, 0.001) AS z_score FROM w),
t AS (SELECT z.*, CASE WHEN z_score > {threshold} THEN 'spike' WHEN z_score < -{threshold} THEN 'drop'
                       ELSE 'normal' END AS anomaly_type FROM z)
SELECT ds, y, rolling_mean, rolling_std, z_score, anomaly_type <> 'normal' AS is_anomaly, anomaly_type{_key_out(key)}
FROM t ORDER BY _k, ds
"""


def growth_sql(series_sql: str, key: str | None) -> str:
    """Half-over-half growth figures in SQL over a keyed series ``(_k, ds, y)``."""

    def r(x: str, d: int) -> str:
        return f"round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0"

    return f"""
WITH s AS ({series_sql}),
o AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY _k ORDER BY ds) AS rn, COUNT(*) OVER (PARTITION BY _k) AS n FROM s),
g AS (SELECT _k, COUNT(*) AS n, AVG(y) AS mean,
             AVG(y) FILTER (WHERE rn <= n // 2) AS first_half, AVG(y) FILTER (WHERE rn > n // 2) AS second_half,
             SUM(y) AS total, COUNT(DISTINCT weekofyear(ds)) AS weeks
      FROM o GROUP BY _k HAVING COUNT(*) >= 14)
SELECT {r('mean', 2)} AS daily_avg_cost, {r('first_half', 2)} AS first_half_daily_avg,
       {r('second_half', 2)} AS second_half_daily_avg,
       {r('100.0 * (second_half - first_half) / greatest(0.01, first_half)', 1)} AS growth_rate_pct,
       {r('30.0 * mean', 2)} AS projected_monthly_cost, {r('total / weeks', 2)} AS weekly_avg_cost{_key_out(key)}
FROM g ORDER BY _k
"""


FORECAST_COSTS_SQL = forecast_sql(_DAILY_COST_SERIES_SQL, None)
FORECAST_COSTS_BY_MODEL_SQL = forecast_sql(_MODEL_COST_SERIES_SQL, "model")
DETECT_ANOMALIES_SQL = anomalies_sql(_DAILY_COST_SERIES_SQL, None)
DETECT_ANOMALIES_BY_USER_SQL = anomalies_sql(_USER_COST_SERIES_SQL, "user_email")
USAGE_GROWTH_SQL = growth_sql(_DAILY_COST_SERIES_SQL, None)
USAGE_GROWTH_BY_MODEL_SQL = growth_sql(_MODEL_COST_SERIES_SQL, "model")
USAGE_GROWTH_BY_PRACTICE_SQL = growth_sql(_PRACTICE_COST_SERIES_SQL, "practice")
ANOMALY_DETAILS_SQL = f"""
WITH a AS ({DETECT_ANOMALIES_SQL.replace('ORDER BY _k, ds', '')})
SELECT ds, round_even(y * 100.0, 0) / 100.0 AS y, round_even(rolling_mean * 100.0, 0) / 100.0 AS rolling_mean,
       round_even(z_score * 100.0, 0) / 100.0 AS z_score, anomaly_type, COUNT(*) OVER () AS anomaly_days
FROM a WHERE is_anomaly ORDER BY ds
"""


def forecast_backtest(series: DataFrame, horizon: int = 14) -> DataFrame:
    """How far off both forecasts would have been on past days, by days ahead.

    Every observed day with at least 14 rows up to it is a cut-off: both forecasts
    are made from the rows up to it alone and compared with the days observed
    later. One row per method and number of days ahead, with the mean absolute
    error, the mean error and the percentage of days inside the band.

    The series has one row per day, so its prefixes are small; they are forecast
    in parallel as series of their own.
    """
    point = F.struct(F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"))
    days = series.agg(F.sort_array(F.collect_list(point)).alias("days"))
    cut_offs = days.where(F.size("days") >= 15).select("days", F.explode(F.sequence(F.lit(14), F.size("days"))).alias("n"))
    prefixes = cut_offs.select(
        F.element_at("days", F.col("n"))["ds"].alias("cut_off"), F.explode(F.slice("days", F.lit(1), F.col("n"))).alias("day")
    ).select("cut_off", "day.*")
    actual = series.select(F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("actual"))

    def compared(method: str, forecast: DataFrame) -> DataFrame:
        ahead = forecast.where("is_forecast").drop("y").join(actual, "ds")
        return ahead.select(
            F.lit(method).alias("method"),
            F.datediff("ds", "cut_off").alias("days_ahead"),
            (F.col("yhat") - F.col("actual")).alias("error"),
            F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper")).alias("inside"),
        )

    both = compared("trend", forecast_costs(prefixes, horizon, ["cut_off"])).unionAll(
        compared("seasonal", seasonal_forecast(prefixes, horizon, ["cut_off"]))
    )
    return both.groupBy("method", "days_ahead").agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("error").alias("bias"),
        (100.0 * F.count_if("inside") / F.count(F.lit(1))).alias("coverage_pct"),
    )

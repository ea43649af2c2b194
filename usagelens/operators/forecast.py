"""Per-segment user forecasts.

A segment is a (platform, country) label pair: 'None' for all values, 'null'
for the NULL platform, otherwise a value.  All segment series come from one
grouping-sets aggregation of the daily users table, and every segment is
fitted in parallel by a grouped pandas function.  A group holds one row per
day of its series, so its memory does not grow with log volume.

The trend is users = b0 + b1·day + ... + b4·day⁴ by ordinary least squares,
with day the number of days since 2021-09-01.  Day is rescaled to [-1, 1]
before solving; the polynomial space, and so the fit, is unchanged, while
the problem stays well conditioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.labels import ALL, UNREPORTED
from usagelens.operators.dashboard import DEFAULT_END, DEFAULT_START, in_range
from usagelens.operators.rollups import ROLLUPS_CTE

ORIGIN = dt.date(2021, 9, 1)
DEGREE = 4
HORIZON_DAYS = 365

PREDICTION_DDL = (
    "date date, day int, users bigint, prediction double, platform string, country string, type string"
)
PREDICTION_COLUMNS = ["date", "day", "users", "prediction", "platform", "country", "type"]


def training_series(daily_users: DataFrame) -> DataFrame:
    """(platform, country, date, users): daily users of every segment.

    One aggregation with grouping sets yields the per-value series and the
    all-values series; grouping() tells an all-values label from a NULL value."""
    grouped = daily_users.groupingSets(
        [["date", "platform", "country"], ["date", "platform"], ["date", "country"], ["date"]],
        "date", "platform", "country",
    ).agg(
        F.sum("users").cast("bigint").alias("users"),
        F.grouping("platform").alias("gp"),
        F.grouping("country").alias("gc"),
    )
    platform = (
        F.when(F.col("gp") == 1, F.lit(ALL))
        .when(F.col("platform").isNull(), F.lit(UNREPORTED))
        .otherwise(F.col("platform"))
    )
    country = F.when(F.col("gc") == 1, F.lit(ALL)).otherwise(F.coalesce("country", F.lit("")))
    return grouped.select(platform.alias("platform"), country.alias("country"), "date", "users")


def last_date(daily_users: DataFrame) -> dt.date | None:
    """The last date of the daily users table: one aggregate value."""
    return daily_users.agg(F.max("date").alias("d")).first()["d"]


def _trend(degree: int):
    """A self-contained least-squares polynomial for executors.

    It is solved and evaluated in whole numbers and fractions: on short series
    the powers of a day a year ahead magnify any rounding of the coefficients."""

    def solve(day, users):
        from fractions import Fraction
        from math import lcm

        middle = sum(day) // len(day)
        x, size = [d - middle for d in day], degree + 1
        powers = [sum(v**k for v in x) for k in range(2 * degree + 1)]
        rows = [
            [Fraction(powers[i + j]) for j in range(size)] + [Fraction(sum(int(y) * v**i for v, y in zip(x, users)))]
            for i in range(size)
        ]
        for i in range(size):  # the normal equations are positive definite: no pivot is 0
            rows[i] = [v / rows[i][i] for v in rows[i]]
            for j in range(size):
                if j != i:
                    rows[j] = [a - rows[j][i] * b for a, b in zip(rows[j], rows[i])]
        common = lcm(*(r[-1].denominator for r in rows))
        coefficients = [int(r[-1] * common) for r in rows]
        return lambda days: [
            Fraction(sum(c * (d - middle) ** k for k, c in enumerate(coefficients)), common) for d in days
        ]

    return solve


def _fitter(horizon_start: dt.date | None, horizon_days: int, degree: int, origin: dt.date, report_failures: bool = False):
    """A self-contained grouped function for executors: fitted and forecast rows of a segment.

    With `report_failures`, a segment that can't be fitted gives one row of type
    'failed' instead of failing the job."""
    solve = _trend(degree)

    def fit(pdf):
        import pandas as pd

        try:
            return fitted(pdf)
        except Exception:
            if not report_failures:
                raise
            labels = {"platform": pdf["platform"].iloc[0], "country": pdf["country"].iloc[0]}
            return pd.DataFrame([{"date": None, "day": 0, "users": 0, "prediction": 0.0, **labels, "type": "failed"}])

    def fitted(pdf):
        import pandas as pd

        cols = ["date", "day", "users", "prediction", "platform", "country", "type"]
        pdf = pdf.sort_values("date")
        if pdf["date"].nunique() < degree + 1 or horizon_start is None:
            return pd.DataFrame(columns=cols)
        dates = pd.to_datetime(pdf["date"]).dt.date
        day = [(d - origin).days for d in dates]
        predicted = solve(day, pdf["users"])
        future = [horizon_start + dt.timedelta(days=i) for i in range(horizon_days + 1)]
        fday = [(d - origin).days for d in future]
        label_p, label_c = pdf["platform"].iloc[0], pdf["country"].iloc[0]
        train = pd.DataFrame({
            "date": list(dates), "day": pd.array(day, dtype="int32"), "users": pdf["users"].astype("int64").to_numpy(),
            "prediction": [float(v) for v in predicted(day)], "platform": label_p, "country": label_c, "type": "train",
        })
        test = pd.DataFrame({
            "date": future, "day": pd.array(fday, dtype="int32"), "users": 0,
            "prediction": [float(v) for v in predicted(fday)], "platform": label_p, "country": label_c, "type": "test",
        })
        return pd.concat([train, test], ignore_index=True)[cols]

    return fit


def forecast_segments(series: DataFrame, horizon_start: dt.date | None,
                      horizon_days: int = HORIZON_DAYS, degree: int = DEGREE,
                      origin: dt.date = ORIGIN, report_failures: bool = False) -> DataFrame:
    """Fitted (type 'train') and forecast (type 'test') rows of every segment in
    `series` with at least degree + 1 dates.  Test rows run from horizon_start
    through horizon_days later, with users 0.  With `report_failures`, a segment
    that can't be fitted gives one row of type 'failed'."""
    return series.groupBy("platform", "country").applyInPandas(
        _fitter(horizon_start, horizon_days, degree, origin, report_failures), PREDICTION_DDL
    )


def segment_forecast(daily_users: DataFrame, platform: str, country: str, **kw) -> DataFrame:
    """Fit and forecast one segment given by its labels."""
    series = training_series(daily_users).where(
        (F.col("platform") == F.lit(platform)) & (F.col("country") == F.lit(country))
    )
    return forecast_segments(series, last_date(daily_users), **kw)


def forecast_all_segments(daily_users: DataFrame, **kw) -> DataFrame:
    """Fit and forecast every segment in one job."""
    return forecast_segments(training_series(daily_users), last_date(daily_users), **kw)


def backtest(daily_users: DataFrame, held_out_days: int = 28, degree: int = DEGREE) -> DataFrame:
    """Held-out accuracy of each segment's trend: fitted without the last
    `held_out_days` days of the table, scored on them.

    One row per segment with at least degree + 1 train dates and one test date:
    platform, country, n_train, n_test, mae, rmse, test_r2 (NULL when the test
    dates all have the same users).  An empty table gives no rows."""
    solve = _trend(degree)

    def score(pdf):
        from fractions import Fraction
        from math import sqrt

        import pandas as pd

        cols = ["platform", "country", "n_train", "n_test", "mae", "rmse", "test_r2"]
        train, test = pdf[~pdf["held_out"]], pdf[pdf["held_out"]]
        if len(train) <= degree or test.empty:
            return pd.DataFrame(columns=cols)
        users = [int(u) for u in test["users"]]
        predicted = solve([int(d) for d in train["day"]], train["users"])([int(d) for d in test["day"]])
        errors, mean = [p - u for p, u in zip(predicted, users)], Fraction(sum(users), len(users))
        squares, spread = sum(e * e for e in errors), sum((u - mean) ** 2 for u in users)
        scores = float(sum(map(abs, errors)) / len(users)), sqrt(squares / len(users)), float(1 - squares / spread) if spread else None
        row = [pdf["platform"].iloc[0], pdf["country"].iloc[0], len(train), len(test)]
        return pd.DataFrame([row + [None if v is None else round(v, 6) for v in scores]], columns=cols)

    last = last_date(daily_users)
    split = training_series(daily_users).select(
        "platform", "country", "users", F.datediff("date", F.lit(ORIGIN)).alias("day"),
        (F.datediff(F.lit(last).cast("date"), "date") < held_out_days).alias("held_out"),
    )
    return split.groupBy("platform", "country").applyInPandas(
        score, "platform string, country string, n_train bigint, n_test bigint, mae double, rmse double, test_r2 double"
    )


def segment_status(series: DataFrame, degree: int = DEGREE) -> DataFrame:
    """(platform, country, n_days, status): Success, or InsufficientData below degree + 1 dates."""
    return series.groupBy("platform", "country").agg(
        F.count_distinct("date").alias("n_days")
    ).withColumn(
        "status",
        F.when(F.col("n_days") > degree, F.lit("Success")).otherwise(F.lit("InsufficientData")),
    )


def train_r2(predictions: DataFrame) -> DataFrame:
    """(platform, country, train_r2, n_days): in-sample R² of each fitted segment.

    NULL when the series is constant (SST = 0).  The segment mean comes from a
    window over the segment's train rows (one row per day), so the rows are
    read once."""
    seg = ["platform", "country"]
    train = predictions.where(F.col("type") == "train").withColumn(
        "mean_users", F.avg("users").over(Window.partitionBy(*seg))
    )
    stats = train.groupBy(*seg).agg(
        F.sum((F.col("users") - F.col("prediction")) ** 2).alias("sse"),
        F.sum((F.col("users") - F.col("mean_users")) ** 2).alias("sst"),
        F.count(F.lit(1)).alias("n_days"),
    )
    r2 = F.when(F.col("sst") == 0, F.lit(None).cast("double")).otherwise(1 - F.col("sse") / F.col("sst"))
    return stats.select(*seg, r2.alias("train_r2"), "n_days")


def forecast_series(predictions: DataFrame, start=None, end=None, country=None, platform=None) -> DataFrame:
    """(date, type, users, prediction) of one stored segment in a date range.

    country None or '' selects the all-values label 'None'; platform None or
    '' selects 'None' and 'null' the unreported platform."""
    start = DEFAULT_START if start is None else start
    end = DEFAULT_END if end is None else end
    c = ALL if country in (None, "") else country
    p = ALL if platform in (None, "") else platform
    rows = predictions.where((F.col("platform") == F.lit(p)) & (F.col("country") == F.lit(c)))
    return in_range(rows, start, end).select("date", "type", "users", "prediction").orderBy("date", "type")


# Reference SQL (DuckDB dialect): the segment series with grouping sets,
# continuing operators.rollups.ROLLUPS_CTE.
SEGMENT_TRAINING_SERIES_SQL = "WITH " + ROLLUPS_CTE + """
SELECT CASE WHEN grouping(platform) = 1 THEN 'None' WHEN platform IS NULL THEN 'null' ELSE platform END AS platform,
       CASE WHEN grouping(country) = 1 THEN 'None' ELSE country END AS country,
       date, CAST(sum(users) AS BIGINT) AS users
FROM daily_users
GROUP BY GROUPING SETS ((date, platform, country), (date, platform), (date, country), (date))
"""

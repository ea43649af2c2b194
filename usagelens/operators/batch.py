"""Answer a batch of dashboard requests in one job.

Each request names a route and its filters.  Matching every request against
every rollup row would form all pairs; instead the rollups are first rolled
up with grouping sets to the labels a filter can name ('None' = all values,
'null' = the NULL platform, or a value), each request is expanded into the
dates of its range, and an equi-join on (date, labels) gives each request
exactly the cells it sums.  Top-k routes rank per request with a window.

Output is one long table: request_id, route, date (series routes), label
(the grouped value), code (map route), value, prediction and type
(forecast route), and rank (ordered routes, 1-based).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import dates
from usagelens.functions.labels import ALL, UNREPORTED
from usagelens.operators.dashboard import DEFAULT_END, DEFAULT_START

OUTPUT_DDL = (
    "request_id bigint, route string, date date, label string, code string, "
    "value double, prediction double, type string, rank int"
)
_COLUMNS = ["request_id", "route", "date", "label", "code", "value", "prediction", "type", "rank"]


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds and segment labels, one row per request and date.

    Empty or unparsable bounds fall back to the dashboard defaults; a start
    after the end selects nothing.  Country '' means all; platform '' or
    NULL means all and 'null' the unreported platform."""
    start = F.coalesce(dates.parse_request_date(F.col("start_date")), F.lit(DEFAULT_START))
    end = F.coalesce(dates.parse_request_date(F.col("end_date")), F.lit(DEFAULT_END))
    country = F.when(F.col("country") == "", F.lit(ALL)).otherwise(F.col("country"))
    platform = F.when(F.col("platform").isNull() | (F.col("platform") == ""), F.lit(ALL)).otherwise(
        F.col("platform")
    )
    base = requests.select(
        "request_id", "route", start.alias("start"), end.alias("end"),
        country.alias("country_label"), platform.alias("platform_label"),
    )
    days = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end")).otherwise(
        F.array().cast("array<date>")
    )
    return base.select("request_id", "route", "country_label", "platform_label", F.explode(days).alias("date"))


def _labelled(df: DataFrame, measure: str, by: list[str], labelled: list[str]) -> DataFrame:
    """Sum `measure` by `by` plus each column of `labelled` both as a value and as 'None'."""
    sets = []
    n = len(labelled)
    for mask in range(1 << n):
        sets.append(by + [c for i, c in enumerate(labelled) if not mask & (1 << i)])
    cols = list(dict.fromkeys(by + labelled))
    g = df.groupingSets(sets, *cols).agg(
        F.sum(measure).alias("value"), *[F.grouping(c).alias(f"g_{c}") for c in labelled]
    )
    out = [F.col(c) for c in by]
    for c in labelled:
        label = F.when(F.col(f"g_{c}") == 1, F.lit(ALL))
        if c == "platform":
            label = label.when(F.col(c).isNull(), F.lit(UNREPORTED))
        out.append(label.otherwise(F.col(c)).alias(f"{c}_label"))
    return g.select(*out, "value")


def _answer(rows: DataFrame, route: str, label: Column | None, date: bool, value: str = "value") -> DataFrame:
    return rows.select(
        "request_id",
        F.lit(route).alias("route"),
        (F.col("date") if date else F.lit(None).cast("date")).alias("date"),
        (label if label is not None else F.lit(None).cast("string")).alias("label"),
        F.lit(None).cast("string").alias("code"),
        F.col(value).cast("double").alias("value"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("int").alias("rank"),
    )


def _ranked(totals: DataFrame, label: str, k: int | None) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(F.desc("value"), F.asc_nulls_last(label))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def answer_requests(requests: DataFrame, daily_users: DataFrame, daily_returned: DataFrame,
                    event_metrics: DataFrame, country_codes: DataFrame,
                    predictions: DataFrame | None = None) -> DataFrame:
    """Answer every request by its route; see the module docstring for the layout."""
    req = parsed_requests(requests)
    routes = []

    def for_route(name):
        # A row for each request and date: far more than the size of the request table suggests, so never broadcast.
        return req.where(F.col("route") == name).hint("merge")

    users_cp = _labelled(daily_users, "users", ["date"], ["platform", "country"])
    for name in ("active_users",):
        rows = for_route(name).join(users_cp, ["date", "platform_label", "country_label"])
        series = rows.groupBy("request_id", "date").agg(F.sum("value").alias("value"))
        routes.append(_answer(series, name, None, True))
    ret_cp = _labelled(daily_returned.withColumnRenamed("returned_count", "users"), "users", ["date"],
                       ["platform", "country"])
    rows = for_route("returning_users").join(ret_cp, ["date", "platform_label", "country_label"])
    routes.append(_answer(rows.groupBy("request_id", "date").agg(F.sum("value").alias("value")),
                          "returning_users", None, True))

    # Platform totals: platform kept as a value, country labelled.
    users_c = _labelled(daily_users, "users", ["date", "platform"], ["country"])
    rows = for_route("users_by_platform").join(users_c, ["date", "country_label"])
    totals = rows.groupBy("request_id", "platform").agg(F.sum("value").alias("value"))
    routes.append(_with_rank(_ranked(totals, "platform", None), "users_by_platform", "platform"))

    # Country totals: country kept as a value, platform labelled.
    users_p = _labelled(daily_users, "users", ["date", "country"], ["platform"])
    for name, k in (("top_countries", 10), ("country_map", None)):
        rows = for_route(name).join(users_p, ["date", "platform_label"])
        rows = rows.where((F.col("country_label") == ALL) | (F.col("country") == F.col("country_label")))
        totals = rows.groupBy("request_id", "country").agg(F.sum("value").alias("value"))
        ranked = _with_rank(_ranked(totals, "country", k), name, "country")
        if name == "country_map":
            codes = F.broadcast(country_codes.select(F.col("country").alias("label"), "code"))
            ranked = ranked.drop("code").join(codes, "label", "left").select(*_COLUMNS)
        routes.append(ranked)

    metrics_c = _labelled(event_metrics, "usage_count", ["date", "usage_type", "language"], ["country"])
    rows = for_route("action_totals").join(metrics_c, ["date", "country_label"])
    totals = rows.groupBy("request_id", "usage_type").agg(F.sum("value").alias("value"))
    routes.append(_with_rank(_ranked(totals, "usage_type", None), "action_totals", "usage_type"))

    rows = for_route("top_languages").join(
        metrics_c.where(F.col("usage_type") == "fileOpen"), ["date", "country_label"])
    totals = rows.groupBy("request_id", "language").agg(F.sum("value").alias("value"))
    routes.append(_with_rank(_ranked(totals, "language", 5), "top_languages", "language"))

    preview = event_metrics.where(F.col("usage_type") == "livePreview")
    preview_c = _labelled(preview.withColumn("country_value", F.col("country")), "usage_count",
                          ["date", "country_value"], ["country"])
    rows = for_route("preview_countries").join(preview_c, ["date", "country_label"])
    totals = rows.groupBy("request_id", F.col("country_value").alias("country")).agg(F.sum("value").alias("value"))
    routes.append(_with_rank(_ranked(totals, "country", 10), "preview_countries", "country"))

    if predictions is not None:
        pred = predictions.select(
            "date", F.col("platform").alias("platform_label"), F.col("country").alias("country_label"),
            "type", F.col("users").cast("double").alias("value"), "prediction",
        )
        rows = for_route("user_predictions").join(pred, ["date", "platform_label", "country_label"])
        routes.append(rows.select(
            "request_id", F.lit("user_predictions").alias("route"), "date",
            F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("code"),
            "value", "prediction", "type", F.lit(None).cast("int").alias("rank"),
        ))

    out = routes[0]
    for r in routes[1:]:
        out = out.unionByName(r.select(*_COLUMNS))
    return out.select(*_COLUMNS)


def _with_rank(ranked: DataFrame, route: str, label: str) -> DataFrame:
    return ranked.select(
        "request_id", F.lit(route).alias("route"), F.lit(None).cast("date").alias("date"),
        F.col(label).alias("label"), F.lit(None).cast("string").alias("code"),
        F.col("value").cast("double").alias("value"), F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("string").alias("type"), F.col("rank").cast("int").alias("rank"),
    )

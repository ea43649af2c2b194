"""Queries over a folder of input tables, each a function of (spark, root).

`root` holds the raw tables as Parquet (log_records, country_codes,
ip_ranges, forecast_requests, forecast_responses, dashboard_requests).  Each
function builds one lazy plan from the raw tables, so every query reads the
whole log corpus and its cost grows with it.  Dashboard queries use their
default parameters here; the operator functions take the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import batch as BATCH
from usagelens.operators import dashboard as D
from usagelens.operators import forecast as FC
from usagelens.operators import geo as GEO
from usagelens.operators import insights as INS
from usagelens.operators import requests as RQ
from usagelens.operators import elements as E
from usagelens.operators import facts as FX
from usagelens.operators import profile as P
from usagelens.operators import rollups as R
from usagelens.plans import erasure, etl, forecast_job, nightly_job
from usagelens.plans.facts import Facts, active_days_from_log_records, facts_from_log_records
from usagelens.session import new_output_dir
from usagelens.sources import predictions as PR
from usagelens.sources import tables
from usagelens.sources.log_table import read_log_records, read_table


def _facts(spark: SparkSession, root: str) -> Facts:
    return facts_from_log_records(read_log_records(spark, root))


def _elements(spark: SparkSession, root: str) -> DataFrame:
    return E.distinct_elements(read_log_records(spark, root))


# ---- ingestion -------------------------------------------------------------

def log_usage_facts(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion job into a fresh folder and read back the usage facts."""
    out = new_output_dir(spark, "facts")
    paths = etl.run_fact_etl(spark, read_log_records(spark, root), out)
    return spark.read.parquet(paths["usage"]).select(*FX.USAGE_COLUMNS)


def log_summary_facts(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion job into a fresh folder and read back the summary facts."""
    out = new_output_dir(spark, "facts")
    paths = etl.run_fact_etl(spark, read_log_records(spark, root), out)
    return spark.read.parquet(paths["summary"]).select(*FX.SUMMARY_COLUMNS)


def log_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    return E.rejected_files(_elements(spark, root))


def bad_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return E.quarantine(_elements(spark, root))


# ---- rollups -----------------------------------------------------------------

def _active_days(spark: SparkSession, root: str) -> DataFrame:
    return active_days_from_log_records(read_log_records(spark, root))


def daily_users(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_users(_active_days(spark, root))


def daily_returned_users(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_returned_users(_active_days(spark, root))


def daily_event_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_event_metrics(_facts(spark, root).usage)


def daily_theme_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_theme_counts(_facts(spark, root).summary)


def client_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return R.client_first_seen(_active_days(spark, root))


# ---- dashboard ---------------------------------------------------------------

def active_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    return D.active_users_per_day(daily_users(spark, root))


def returning_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    return D.returning_users_per_day(daily_returned_users(spark, root))


def users_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return D.users_by_platform(daily_users(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return D.top_countries(daily_users(spark, root))


def users_by_country_map(spark: SparkSession, root: str) -> DataFrame:
    return D.users_by_country_map(daily_users(spark, root), read_table(spark, root, "country_codes"))


def action_totals(spark: SparkSession, root: str) -> DataFrame:
    return D.action_totals(daily_event_metrics(spark, root))


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    return D.top_languages(daily_event_metrics(spark, root))


def top_preview_countries(spark: SparkSession, root: str) -> DataFrame:
    return D.top_preview_countries(daily_event_metrics(spark, root))


def theme_totals(spark: SparkSession, root: str) -> DataFrame:
    return D.theme_totals(daily_theme_counts(spark, root))


def distinct_active_clients_in_range(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_active_clients_in_range(R.active_with_platform(_active_days(spark, root)))


def returning_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    active_days = _active_days(spark, root)
    return D.returning_rate_by_country(R.daily_users(active_days), R.daily_returned_users(active_days))


# ---- raw-log profile -----------------------------------------------------------

def _profile_records(spark: SparkSession, root: str) -> DataFrame:
    return E.profile_records(_elements(spark, root))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    return P.corpus_size(_elements(spark, root))


def record_field_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.record_field_counts(_profile_records(spark, root))


def event_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.event_category_counts(_profile_records(spark, root))


def usage_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.usage_action_counts(_profile_records(spark, root))


def os_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.os_key_counts(_profile_records(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    return P.top_clients(_profile_records(spark, root))


def distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_clients(_profile_records(spark, root))


def platform_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.platform_coverage(_profile_records(spark, root))


def client_time_extent(spark: SparkSession, root: str) -> DataFrame:
    return P.client_time_extent(_profile_records(spark, root))


def client_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.client_time_histogram(spark, _profile_records(spark, root))


def bad_client_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return P.bad_client_timestamps(_profile_records(spark, root))


def valid_client_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return P.valid_client_timestamps(_profile_records(spark, root))


def approx_client_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_client_time_quantiles(_profile_records(spark, root))


def sample_log_files(spark: SparkSession, root: str) -> DataFrame:
    return P.sample_log_files(_elements(spark, root))


# ---- privacy requests ----------------------------------------------------------

def erase_clients(spark: SparkSession, root: str, client_ids: list[str] | None = None) -> DataFrame:
    """Build the dashboard's tables, erase clients from all of them and read the daily users back.

    By default the clients that sent the most records are erased."""
    if client_ids is None:
        client_ids = [r.client_id for r in top_clients(spark, root).collect()]
    out = new_output_dir(spark, "erasure")
    nightly_job.take_in(spark, read_log_records(spark, root), out, night=0)
    erasure.erase(spark, client_ids, out)
    return nightly_job.read_users(spark, out).select("date", "platform", "country", "users")


# ---- forecasts ---------------------------------------------------------------

def training_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily users rollup as the unpartitioned training table and read it back."""
    path = tables.write_training_table(daily_users(spark, root), f"{new_output_dir(spark, 'training')}/users")
    return spark.read.parquet(path)


def segment_training_series(spark: SparkSession, root: str) -> DataFrame:
    return FC.training_series(daily_users(spark, root))


def segment_forecast(spark: SparkSession, root: str, platform: str = "None", country: str = "None") -> DataFrame:
    """Fit one segment (all users by default) from the training table and read its rows back."""
    training = f"{new_output_dir(spark, 'training')}/users"
    tables.write_training_table(daily_users(spark, root), training)
    out = new_output_dir(spark, "predictions")
    forecast_job.run_segment(spark, training, out, platform, country)
    return PR.read_predictions(spark, out).where(
        (F.col("platform") == platform) & (F.col("country") == country)
    )


def _stored_predictions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    training = training_users_table(spark, root)
    out = new_output_dir(spark, "predictions")
    forecast_job.run_all_segments(spark, training, out, table=table)
    return PR.read_predictions(spark, out)


def forecast_all_segments(spark: SparkSession, root: str) -> DataFrame:
    return _stored_predictions(spark, root)


def segment_train_r2(spark: SparkSession, root: str) -> DataFrame:
    return FC.train_r2(_stored_predictions(spark, root))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_series(_stored_predictions(spark, root))


def refresh_prediction_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store all segments, refresh the catalogued partitions and list them."""
    table = f"user_predictions_{uuid.uuid4().hex[:8]}"
    _stored_predictions(spark, root, table=table)
    return PR.listed_partitions(spark, table)


# ---- forecast requests ---------------------------------------------------------

def normalised_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    return RQ.normalised_requests(read_table(spark, root, "forecast_requests"))


def forecast_request_status(spark: SparkSession, root: str) -> DataFrame:
    return RQ.request_status(read_table(spark, root, "forecast_requests"),
                             read_table(spark, root, "forecast_responses"))


def missing_forecast_segments(spark: SparkSession, root: str) -> DataFrame:
    return RQ.missing_segments(read_table(spark, root, "forecast_requests"), _stored_predictions(spark, root))


# ---- IP geolocation --------------------------------------------------------------

def geolocate_ips(spark: SparkSession, root: str) -> DataFrame:
    return GEO.geolocate_ips(_elements(spark, root), read_table(spark, root, "ip_ranges"))


def anonymise_records(spark: SparkSession, root: str) -> DataFrame:
    """Write anonymised elements to a fresh folder; return the located ones from there."""
    out = new_output_dir(spark, "anonymised")
    tables.write_report(GEO.anonymise(_elements(spark, root), read_table(spark, root, "ip_ranges")), out)
    return spark.read.parquet(out).where("located").select("file_name", "pos", "continent", "country", "city")


# ---- insights ------------------------------------------------------------------

def weekly_active_clients(spark: SparkSession, root: str) -> DataFrame:
    return INS.weekly_active_clients(_facts(spark, root).usage)


def client_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return INS.client_retention_cohorts(_facts(spark, root).usage)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return FC.backtest(daily_users(spark, root))


def live_preview_adoption(spark: SparkSession, root: str) -> DataFrame:
    return INS.live_preview_adoption(_facts(spark, root).usage)


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return INS.approx_daily_users(_facts(spark, root).usage)


def approx_distinct_clients_by_country(spark: SparkSession, root: str) -> DataFrame:
    return INS.approx_distinct_clients_by_country(_facts(spark, root).usage)


def approx_top_languages(spark: SparkSession, root: str) -> DataFrame:
    return INS.approx_top_languages(_facts(spark, root).usage)


def duplicate_upload_report(spark: SparkSession, root: str) -> DataFrame:
    return INS.duplicate_uploads(_elements(spark, root))


# ---- dashboard request batch -------------------------------------------------------

def dashboard_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged dashboard request; forecasts come from the stored predictions."""
    active_days = _active_days(spark, root)
    return BATCH.answer_requests(
        read_table(spark, root, "dashboard_requests"),
        R.daily_users(active_days),
        R.daily_returned_users(active_days),
        R.daily_event_metrics(_facts(spark, root).usage),
        read_table(spark, root, "country_codes"),
        _stored_predictions(spark, root),
    )


# ---- streaming forecast worker -----------------------------------------------------

def forecast_request_worker(spark: SparkSession, root: str) -> DataFrame:
    """Serve the request table as a stream; return the predictions of the requested segments."""
    from usagelens.streaming import forecast_worker as FW

    base = new_output_dir(spark, "worker")
    training = f"{base}/training"
    tables.write_training_table(daily_users(spark, root), training)
    query = FW.start_worker(spark, FW.request_stream(spark, root), training, f"{base}/predictions",
                            f"{base}/completions", f"{base}/checkpoint")
    query.awaitTermination()
    requested = RQ.requested_segments(read_table(spark, root, "forecast_requests"))
    return PR.read_predictions(spark, f"{base}/predictions").join(requested, ["platform", "country"], "left_semi")

"""From raw log elements to the two fact tables, as one lazy plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from usagelens.operators import elements as E
from usagelens.operators import facts as FX
from usagelens.operators import rollups as R


@dataclass(frozen=True)
class Facts:
    usage: DataFrame
    summary: DataFrame


def facts_from_elements(elements: DataFrame, clock: str = "server") -> Facts:
    """Usage and summary facts of de-duplicated log elements in tolerant mode."""
    records = E.tolerant_records(elements, clock=clock)
    return Facts(FX.usage_facts(records), FX.summary_facts(records))


def facts_from_log_records(log_records: DataFrame, clock: str = "server") -> Facts:
    """Usage and summary facts of the raw log table in tolerant mode."""
    return facts_from_elements(E.distinct_elements(log_records), clock=clock)


@dataclass(frozen=True)
class Rollups:
    users: DataFrame
    returned_users: DataFrame
    event_metrics: DataFrame
    theme: DataFrame


def active_days_from_facts(facts: Facts) -> DataFrame:
    """Active client-days with their reported platforms, from the fact tables."""
    return R.active_client_days(R.keyed_activity(facts.usage, facts.summary))


def active_days_from_log_records(log_records: DataFrame) -> DataFrame:
    """Active client-days with their reported platforms, in one pass over the raw log."""
    records = E.tolerant_records(E.distinct_elements(log_records))
    return R.active_client_days(R.keyed_activity_from_records(records))


def rollups_from_facts(facts: Facts, active_days: DataFrame | None = None) -> Rollups:
    active_days = active_days_from_facts(facts) if active_days is None else active_days
    return Rollups(
        users=R.daily_users(active_days),
        returned_users=R.daily_returned_users(active_days),
        event_metrics=R.daily_event_metrics(facts.usage),
        theme=R.daily_theme_counts(facts.summary),
    )

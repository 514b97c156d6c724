"""Sessionize web events by device and inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.sessions import sessionize
from tillmart.plans import staging
from tillmart.plans.models import Models

DEVICE = "anonymous_id"

# An inactivity gap longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)


def visits(web_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Assign each staged event a per-device session number, position within the session and entry channel."""
    events = web_events.select("event_id", DEVICE, "event_ts", "channel").dropna(
        subset=[DEVICE, "event_ts"]
    )
    return sessionize(
        events, DEVICE, "event_ts", "event_id", gap, entry="channel"
    ).drop("channel")


def web_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged web events and assign them to sessions."""
    return visits(Models.open(spark, data_dir).staged(staging.WEB_EVENTS))

"""Audience selection, message delivery and campaign analytics on Spark.

This package exports everything needed for a daily run. Reports are in :mod:`porchlight.plans`.
"""

from porchlight.delivery.settings import BreakerPolicy, RetryPolicy, Sender
from porchlight.delivery.waves import SendStopped
from porchlight.jobs.campaign import (
    DailyRun,
    NothingDelivered,
    RunResult,
    run_campaign,
    run_scored_campaign,
)
from porchlight.operators.audience import AudienceRules, select_audience
from porchlight.operators.validation import GateRules
from porchlight.session import build_session
from porchlight.sources.campaign import Campaign
from porchlight.sources.tables import Tables

__version__ = "0.2.0"

__all__ = [
    "AudienceRules",
    "BreakerPolicy",
    "Campaign",
    "DailyRun",
    "GateRules",
    "NothingDelivered",
    "RetryPolicy",
    "RunResult",
    "SendStopped",
    "Sender",
    "Tables",
    "build_session",
    "run_campaign",
    "run_scored_campaign",
    "select_audience",
]

"""Funnel analytics, verification and interview scheduling for job offers, on Spark."""

from offertrail.session import cluster_session, local_session
from offertrail.sources.store import Store

__all__ = ["Store", "cluster_session", "local_session"]

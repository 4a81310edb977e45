"""Billing and tax compliance jobs for marketplace data, on Apache Spark."""

from tallyward.functions.dates import Period
from tallyward.session import build_session
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.store import Store

__all__ = ["Ledger", "Period", "Store", "build_session", "open_ledger"]

"""Chargebook: maintain, audit and report on a credit-card ledger with PySpark."""

from chargebook.session import build_session
from chargebook.sources.ledger import Ledger

__all__ = ["Ledger", "build_session"]

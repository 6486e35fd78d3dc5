"""Ledger business rules, implemented as DataFrame transformations that do not publish tables."""

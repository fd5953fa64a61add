"""Lightweight models of load behaviour, trained on Spark aggregates of the ledger and the source data."""

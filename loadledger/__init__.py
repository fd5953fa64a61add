"""Audited incremental loads for PySpark.

A *control table* defines jobs and their targets. A *ledger* holds one row per registration of a work *item*, the set of
source rows sharing an item id. Pending items are grouped into *batches*, and batches are loaded into a permanent
or a staging target.
"""

from loadledger.schemas import ITEM
from loadledger.session import build_session
from loadledger.sources.database import Database

__all__ = ["ITEM", "Database", "build_session"]

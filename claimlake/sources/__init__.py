"""Where data comes from and goes to: raw tables, file scans and catalog tables."""

from claimlake.sources.catalog import Lakehouse, work_root
from claimlake.sources.raw import read_raw

__all__ = [
    "Lakehouse",
    "read_raw",
    "work_root",
]

"""Student-progress analytics on Spark: the roster and its related jobs and reports."""

from termwise.config import WINTER_2021, ReportConfig
from termwise.sources.records import Records

__all__ = ["WINTER_2021", "Records", "ReportConfig"]

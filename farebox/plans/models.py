"""Model graph: how the serving models are derived from the raw tables.

Functions here compose staging and serving; ``jobs.serving`` stores what they give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.tables import Tables
from . import serving, staging


def dim(tables: Tables, corrected: bool = False) -> DataFrame:
    """The zone dimension built from the seed."""
    return serving.dim_zones(serving.seed_zones(tables.zones), corrected)


def fact(tables: Tables, corrected: bool = False) -> DataFrame:
    """The fact table built from staged green and yellow trips and the dimension.

    Its partitions hold ranges of pickup times, ready to be stored by month.
    """
    return serving.fact_trips(staging.stage_green(tables, by_time=True),
                              staging.stage_yellow(tables, by_time=True),
                              dim(tables, corrected), corrected)

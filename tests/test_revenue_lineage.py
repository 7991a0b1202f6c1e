"""The files behind the mart: against reference SQL, and adding up to the mart itself."""

import pytest
from pyspark.sql import functions as F

from farebox.jobs import serving
from farebox.plans.revenue_lineage_sql import REVENUE_FILE_LINEAGE_SQL
from farebox.plans.serving import MART_KEYS

from .conftest import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same(serving.revenue_file_lineage(spark, data_dir(scale)), REVENUE_FILE_LINEAGE_SQL,
                data_dir(scale))


def test_files_add_up_to_the_mart(spark, root_small):
    files = (serving.revenue_file_lineage(spark, root_small).groupBy(*MART_KEYS)
             .agg(F.sum("trips"), F.sum("total_amount").cast("decimal(38,9)")))
    mart = serving.monthly_zone_revenue(spark, root_small).select(
        *MART_KEYS, "total_monthly_trips", "monthly_revenue_total_amount")
    assert files.exceptAll(mart).isEmpty() and mart.exceptAll(files).isEmpty()

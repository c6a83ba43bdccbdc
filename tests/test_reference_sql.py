"""Every query that SQL can state exactly, compared with its DuckDB reference SQL.

Run over the regular sample and over the sample with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from salesops.plans import customers, sales

# Kernel sums add many doubles in different orders; compare them loosely.
LOOSE = {"sale_amount_density_by_region": (sales.sale_amount_density_by_region, sales.SALE_AMOUNT_DENSITY_BY_REGION_SQL)}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LOOSE))
def test_float_sums_match_reference_sql(spark, test_data_dir, sample, name):
    query, sql = LOOSE[name]
    data_dir = f"{test_data_dir}/{sample}"
    assert_matches_sql(query(spark, data_dir), data_dir, sql, rel=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_purchase_history_figures_match_reference_sql(spark, test_data_dir, sample):
    data_dir = f"{test_data_dir}/{sample}"
    history = customers.customer_purchase_history(spark, data_dir).drop("full_name", "email", "city", "data_quality_flag")
    assert_matches_sql(history, data_dir, customers.CUSTOMER_PURCHASE_FIGURES_SQL)

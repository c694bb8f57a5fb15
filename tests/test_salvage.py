"""Tests for recovering products from malformed payloads. All payloads are synthetic and deliberately corrupted."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoptrail.quality.queries import salvage_broken_payloads
from shoptrail.quality.salvage import recover_products
from tests.records import make_log
from tests.support import table


def test_most_codes_recovered_from_sample_logs_are_in_catalog(spark, sample_dir):
    recovered_df = salvage_broken_payloads(spark, sample_dir)
    total_count, in_catalog_count = recovered_df.select(
        F.count("*"), F.count_if("in_catalog")
    ).first()
    assert total_count > 100
    assert in_catalog_count > 0.8 * total_count


def test_recovered_rows_have_product_code_and_damage_type(spark, data_dir):
    assert all(
        row.productCode and row.damage
        for row in salvage_broken_payloads(spark, data_dir).collect()
    )

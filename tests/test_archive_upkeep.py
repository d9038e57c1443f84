"""Compacting, repairing and recovering from the archive, interrupted and in parallel with other work."""

from __future__ import annotations

import glob
import os

import pytest

from tests.compare import normalise
from tillwave.plans.archive_repair import without_repeats
from tillwave.schemas import SALE_SCHEMA
from tillwave.sources.tables import read_table
from tillwave.streaming import  recovery


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_seeds_left_half_written_are_written_again(spark, odd, scratch):
    checkpoint = os.path.join(scratch, "totals")
    os.makedirs(f"{checkpoint}/seeds/attempt-0/_temporary")
    archive = read_table(spark, odd, "sale_archive")
    seeds = recovery.written_seeds(spark, archive, recovery.rollups.BY_BRAND, checkpoint)
    assert not seeds.endswith("attempt-0")
    assert recovery.written_seeds(spark, archive.limit(0), recovery.rollups.BY_BRAND, checkpoint) == seeds


def test_repair_keeps_one_of_each_row(spark, odd):
    archive = read_table(spark, odd, "sale_archive")
    hot = archive.where("customerId is null or customerId is not null").limit(1)
    # One row stands for a third of the table.
    repeated = archive.unionByName(hot.crossJoin(spark.range(archive.count() // 2)).drop("id"))
    once = _rows(without_repeats(archive))
    assert _rows(without_repeats(repeated)) == once == _rows(without_repeats(without_repeats(archive)))
    # The same id with another case or blank stays a sale of its own.
    sales = spark.createDataFrame([("a", "X"), ("a", "x"), ("a", "x "), ("a", "x"), ("a", None), (None, None), ("a", None)],
                                  "transactionId string, productBrand string")
    sales = spark.createDataFrame([], SALE_SCHEMA).unionByName(sales, allowMissingColumns=True)
    assert without_repeats(sales).count() == 4

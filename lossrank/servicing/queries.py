"""Servicing feed reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.servicing.roll_rates import roll_rates
from lossrank.sources.tables import loan_book, loan_updates


def status_roll_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return status transition rates for the loan book's open accounts over the entire feed."""
    return roll_rates(loan_book(spark, sf_dir), loan_updates(spark, sf_dir))

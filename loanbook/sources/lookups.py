"""Built-in lookup relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.feeds import FEED_SCHEMAS

# Credit-score bands: id, name, score range and risk label, best risk last.
RISK_BANDS = [
    (1, "poor", 300, 559, "high"),
    (2, "fair", 560, 659, "medium_high"),
    (3, "good", 660, 724, "medium"),
    (4, "very_good", 725, 759, "low_medium"),
    (5, "excellent", 760, 900, "low"),
]


def risk_bands(spark: SparkSession) -> DataFrame:
    """The five-row band lookup, for runs that receive no band table.

    Jobs use the delivered band table when there is one; its score ranges may
    differ, but the report reads only band name and risk label.
    """
    return spark.createDataFrame(RISK_BANDS, FEED_SCHEMAS["risk_bands"])

"""Read and write worklists as rank-ordered CSV files with a header row. Values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lossrank.functions.text import quoted
from lossrank.sources.tables import latest_version, next_version_path

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def worklist_path(out_dir: str, k: int) -> str:
    """Return the versioned worklist directory for capacity ``k``. The name uses ``k`` even if fewer accounts exist."""
    return f"{out_dir}/top_{k}_ranked_accounts"


def write_worklist(
    ranked: DataFrame, columns: Sequence[str], out_dir: str, k: int
) -> None:
    """Write the ``columns`` of a top-K table as the next worklist version, in a single file sorted by ``rank``."""
    sorted_df = (
        ranked.coalesce(1).sortWithinPartitions("rank").select(*map(quoted, columns))
    )
    sorted_df.write.csv(
        next_version_path(ranked.sparkSession, worklist_path(out_dir, k)),
        **_CSV_OPTIONS,
    )


def read_worklist(
    spark: SparkSession, worklist_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete version of a worklist, adding each record's position in the file as ``rank``."""
    # Use a nullValue that never occurs in the data to distinguish quoted empty strings from empty fields.
    records = spark.read.csv(
        latest_version(spark, worklist_dir),
        schema,
        multiLine=True,
        nullValue="\0",
        **_CSV_OPTIONS,
    )
    return records.coalesce(1).selectExpr(
        "monotonically_increasing_id() + 1 AS rank", "*"
    )


def write_team_worklists(ranked: DataFrame, team_column: str, out_dir: str) -> None:
    """Write a per-group top-K table as ``team_worklists``, with one file per value of ``team_column``.

    Partition names end in a hash to avoid collisions between teams that differ only in case, spaces or accents.
    """
    team_name = f"string({quoted(team_column)})"
    partition_name = f"concat(left(regexp_replace({team_name}, '[^A-Za-z0-9]', '_'), 40), '-', left(sha2({team_name}, 256), 16))"
    (
        ranked.withColumn("team", expr(f"coalesce({partition_name}, 'unassigned')"))
        .repartition("team")
        .sortWithinPartitions("team", "rank")
        .write.partitionBy("team")
        .csv(
            next_version_path(ranked.sparkSession, f"{out_dir}/team_worklists"),
            **_CSV_OPTIONS,
        )
    )

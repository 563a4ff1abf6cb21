"""Written insights over the three exports at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.operators.narrative import narrate
from framewise.sources.tables import read_table

# Keys and file positions carry no insight of their own.
ID_COLUMNS = {
    "rides": ("row_no", "ride_id", "driver_id"),
    "readings": ("row_no", "device_id"),
    "responses": ("row_no", "respondent_id"),
}


def insight_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight sentences, chart commentary and fill advice for rides, readings and responses."""
    out = None
    for table, ids in ID_COLUMNS.items():
        part = narrate(read_table(spark, data_dir, table), table, ids)
        out = part if out is None else out.unionByName(part)
    return out

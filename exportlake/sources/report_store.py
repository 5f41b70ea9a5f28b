"""Report storage: each report is saved as a typed table and as JSON records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from exportlake.operators.results import json_record
from exportlake.sources.stored_table import StoredTable, TableVersion

_MAX_WRITING_TASKS = 32


class ReportStore:
    """Stores reports under `location`, one directory per report, partitioned by the column `by`."""

    def __init__(self, spark: SparkSession, location: str, by: str = "report_day"):
        self.spark = spark
        self.location = location
        self.by = by

    def table(self, report_name: str) -> StoredTable:
        """Return the report's typed table."""
        return StoredTable(self.spark, f"{self.location}/{report_name}/table", self.by)

    def records(self, report_name: str) -> StoredTable:
        """Return the report's published JSON Lines table, which exposes each line as `value`."""
        return StoredTable(
            self.spark, f"{self.location}/{report_name}/json", self.by, "text"
        )

    def store(
        self, report_name: str, df: DataFrame, partition_values: Collection = ()
    ) -> TableVersion:
        """Overwrite the partitions in `df` and in `partition_values`, and return only the newly written data."""
        output_df = df if len(partition_values) == 1 else self._shared_out(df)
        return (
            self.table(report_name)
            .replace_folders(output_df, partition_values)
            .additions()
        )

    def store_whole(self, report_name: str, df: DataFrame) -> TableVersion:
        """Overwrite the entire report with `df`, dropping any partitions that are not in `df`."""
        return self.table(report_name).replace(self._shared_out(df))

    def publish(
        self, report_name: str, df: DataFrame, partition_values: Collection = ()
    ) -> DataFrame:
        """Write `df` to the typed table and as JSON records, and return the rows read back from the table."""
        stored_df = self.store(report_name, df, partition_values).read()
        json_col = json_record(
            [field for field in stored_df.schema if field.name != self.by]
        )
        self.records(report_name).replace_folders(
            stored_df.select(json_col.alias("value"), self.by), partition_values
        )
        return stored_df

    def published(
        self,
        report_name: str,
        json_schema: str,
        partition_values: Collection | None = None,
    ) -> DataFrame:
        """Read the JSON records as the partition column, the raw `value` and the fields in `json_schema`."""
        records_df = self.records(report_name).read(partition_values)
        return records_df.select(
            self.by, "value", inline(array(from_json("value", json_schema)))
        )

    def _shared_out(self, df: DataFrame) -> DataFrame:
        """Repartition to parallelize file creation, the main cost when table partitions hold only a row or two."""
        return df.repartition(
            min(self.spark.sparkContext.defaultParallelism, _MAX_WRITING_TASKS)
        )

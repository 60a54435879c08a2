"""The input tables, each stored as `<name>.parquet` (a file or a folder) in one data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studytrail.schema import TABLE_SCHEMAS
from studytrail.sources.packed import read_packed_exports
from studytrail.storage import paths


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at `path` using the schema of the input table `name`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Accessors for the input tables in a data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str, max_bytes_per_trigger: int = 256 << 30) -> DataFrame:
        """Read the table as a stream of incoming Parquet files."""
        path = self.path(name)
        if paths.is_file(self.spark, path):
            # The file stream source accepts a folder or a glob, but not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)

    @property
    def sessions(self) -> DataFrame:
        return self.read("practice_sessions")

    @property
    def uploads(self) -> DataFrame:
        return self.read("uploads")

    @property
    def files(self) -> DataFrame:
        return read_packed_exports(self.spark, self.path("export_files"))

    @property
    def daily(self) -> DataFrame:
        return self.read("daily_records")

    @property
    def excluded(self) -> DataFrame:
        return self.read("excluded_students")

    @property
    def periods(self) -> DataFrame:
        return self.read("report_periods")

    @property
    def messages(self) -> DataFrame:
        return self.read("feedback_messages")

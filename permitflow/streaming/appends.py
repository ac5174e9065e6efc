"""Row-at-a-time streams: each arriving row is handled on its own, so the
built-in file sink, which commits every batch's files exactly once through
its own log, gives exactly-once output across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from permitflow.operators import clean, county


def start_append(df: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(out)


def late_line_alerts(lines: DataFrame) -> DataFrame:
    """Streaming alerts for lines dated outside their report's year."""
    return clean.late_report_rows(lines)


def cleaned_county_rows(extracts: DataFrame) -> DataFrame:
    return county.clean_county(extracts).select(*county.CLEAN_COUNTY_COLUMNS)


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_append(spark: SparkSession, df: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append every available row to ``out`` and return the committed output."""
    start_append(df, out, checkpoint).awaitTermination()
    return spark.read.parquet(out)

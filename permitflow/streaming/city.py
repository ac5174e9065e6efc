"""Continuous cleaning of city report lines.

Lines arrive as files in a folder. A streaming aggregation keeps, in Spark's
fault-tolerant state store, the cleaned row of every (permit_number, geocode)
seen so far; each micro-batch emits only the keys whose row changed (update
mode). ``foreachBatch`` upserts those rows into the cleaned permit table and,
when asked, refreshes the yearly summary for the years they touch and the
unlocated list for the geocodes they touch.

The cleaned table and the unlocated list are hash-bucketed
(``sinks.BucketedTable``): a batch rewrites only the buckets its keys fall in
and switches a manifest atomically; the small summary is versioned whole. A
batch replayed after a failure upserts the same rows again, which leaves the
same tables, so together with the query checkpoint nothing is lost or counted
twice across restarts. The final
state does not depend on arrival order or batch sizes, because every kept
value is an order-independent minimum over the key's lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from permitflow.operators import clean, locate, summary
from permitflow.sources import sinks

KEY = ["permit_number", "geocode"]


def year_bucket(sub_buckets: int = 4):
    """Bucket of a cleaned row: the year its permit number starts with and a
    small hash. A report covers one year, so its lines rewrite only that
    year's buckets."""
    def bucket():
        prefix = F.coalesce(F.regexp_extract(F.col("permit_number"), r"^([0-9]{4})", 1), F.lit(""))
        prefix = F.when(prefix == "", F.lit("other")).otherwise(prefix)
        h = F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(sub_buckets))
        return F.concat_ws("-", prefix, h.cast("string"))
    return bucket


def read_line_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """City report lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def cleaned_row_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the cleaned row of every permit and geocode."""
    return clean.dedupe_city_lines(clean.residential_lines(lines))


def _finish(rows: DataFrame) -> DataFrame:
    return (rows.withColumns({"year": F.year("permit_issued_date"), "city": F.lit(clean.CITY_NAME)})
            .select(*clean.CLEAN_CITY_COLUMNS))


def _key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.select(F.col("permit_number").alias("_kp"), F.col("geocode").alias("_kg")).distinct()
    cond = (F.col("permit_number") == F.col("_kp")) & F.col("geocode").eqNullSafe(F.col("_kg"))
    return left.join(r, cond, how).drop("_kp", "_kg") if how != "left_anti" else left.join(r, cond, how)


def _year_join(df: DataFrame, years: DataFrame, how: str) -> DataFrame:
    y = years.select(F.col("year").alias("_y")).distinct()
    return df.join(y, F.col("year").eqNullSafe(F.col("_y")), how)


class CityTables:
    """Locations of the tables a city stream maintains below ``out``."""

    def __init__(self, out: str):
        out = out.rstrip("/")
        self.cleaned = f"{out}/cleaned"
        self.summary = f"{out}/summary"
        self.unlocated = f"{out}/unlocated"
        self.file_years = f"{out}/file_years"
        self.checkpoints = f"{out}/_checkpoints"


def _current(spark: SparkSession, store: str, empty: DataFrame) -> DataFrame:
    df = sinks.read_versioned(spark, store)
    return df if df is not None else empty


def make_batch_writer(spark: SparkSession, tables: CityTables, maintain: Iterable[str],
                      lookups: dict[str, DataFrame] | None = None):
    maintain = set(maintain)
    cleaned = sinks.BucketedTable(spark, tables.cleaned, KEY, bucket_by=year_bucket())
    unlocated = sinks.BucketedTable(spark, tables.unlocated, KEY, bucket_by=year_bucket())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = _finish(batch).persist()
        if "summary" in maintain:
            # Written before the cleaned rows, so that a batch repeated after a
            # stop still finds the years which its permits leave.
            stored = cleaned.read(changes.schema)
            years = (_key_join(stored, changes, "left_semi").select("year")
                     .unionByName(changes.select("year")).distinct().persist())
            after = _key_join(stored, changes, "left_anti").unionByName(changes)
            fresh = summary.jurisdiction_summary(_year_join(after, years, "left_semi"), "city")
            prev_summary = _current(spark, tables.summary, spark.createDataFrame([], fresh.schema))
            sinks.write_versioned(_year_join(prev_summary, years, "left_anti").unionByName(fresh), tables.summary)
            years.unpersist()
        cleaned.upsert(changes)
        table = cleaned.read(changes.schema)

        if "unlocated" in maintain:
            geocodes = changes.where(F.col("geocode").isNotNull()).select(F.col("geocode").alias("_g")).distinct()
            by_geocode = table.join(geocodes, F.col("geocode") == F.col("_g"), "left_semi")
            affected = by_geocode.unionByName(_key_join(table, changes, "left_semi")).distinct()
            fresh = locate.unlocated(locate.locate(affected, lookups=lookups))
            unlocated.upsert(fresh, deletes=affected)
        changes.unpersist()

    return write_batch


def _write_file_years(spark: SparkSession, tables: CityTables):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prev = _current(spark, tables.file_years, spark.createDataFrame([], batch.schema))
        keys = batch.select(F.col("src_file").alias("_f"), F.col("year").alias("_y"))
        kept = prev.join(keys, (F.col("src_file") == F.col("_f")) & F.col("year").eqNullSafe(F.col("_y")), "left_anti")
        sinks.write_versioned(kept.unionByName(batch), tables.file_years)
    return write_batch


def start_city_stream(spark: SparkSession, lines: DataFrame, out: str,
                      maintain: Iterable[str] = ("summary", "unlocated"),
                      parcels: DataFrame | None = None, addrs: DataFrame | None = None,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the cleaning stream (and the per-file year check) on ``lines``.

    ``maintain`` may name 'summary' and 'unlocated'; the latter needs the
    parcel and address layers, whose lookups are built once and cached.
    """
    tables = CityTables(out)
    lookups = None
    if "unlocated" in set(maintain):
        lookups = {k: v.persist() for k, v in locate.build_lookups(parcels, addrs).items()}

    def started(df, name, fn, mode):
        w = (df.writeStream.outputMode(mode).option("checkpointLocation", f"{tables.checkpoints}/{name}")
             .foreachBatch(fn))
        w = w.trigger(availableNow=True) if available_now else w
        return w.start()

    checked = clean.with_line_fields(lines).where(clean.passes_line_rules())
    years = (checked.groupBy("src_file", F.year("permit_issued_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col("permit_issued_date").isNull()).alias("null_dates")))
    return [started(cleaned_row_stream(lines), "cleaned", make_batch_writer(spark, tables, maintain, lookups),
                    "update"),
            started(years, "file_years", _write_file_years(spark, tables), "update")]


def run_city_stream(spark: SparkSession, lines: DataFrame, out: str, **kwargs) -> CityTables:
    """Process every line available now, then stop; returns the table locations."""
    for q in start_city_stream(spark, lines, out, **kwargs):
        q.awaitTermination()
    return CityTables(out)


def single_year_report(spark: SparkSession, tables: CityTables) -> DataFrame:
    """The one-year check of every report file seen by the stream."""
    fy = sinks.read_versioned(spark, tables.file_years)
    return (fy.groupBy("src_file")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("year").alias("n_years"),
                 F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                 F.sum("null_dates").alias("null_dates"))
            .withColumn("single_year", F.col("n_years") == 1))


CLEANED_SCHEMA = ("permit_number string, geocode string, permit_type string, dwellings int, address string, "
                  "permit_issued_date timestamp_ntz, year int, construction_type string, city string")
UNLOCATED_SCHEMA = "permit_number string, geocode string, address string, year int, dwellings int"


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of a table maintained by the stream."""
    from pyspark.sql.types import _parse_datatype_string
    name = store.rstrip("/").rsplit("/", 1)[-1]
    if name in ("cleaned", "unlocated"):
        schema = _parse_datatype_string(CLEANED_SCHEMA if name == "cleaned" else UNLOCATED_SCHEMA)
        return sinks.BucketedTable(spark, store, KEY, bucket_by=year_bucket()).read(schema)
    return sinks.read_versioned(spark, store)

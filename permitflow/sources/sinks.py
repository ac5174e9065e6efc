"""Writers for cleaned permits, result tables, feature lines and the stored
summary."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv_by(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 columns: list[str] | None = None) -> None:
    """CSV with a header, one folder per partition value (e.g. per year).

    Only the partitions present in ``df`` are replaced, so a rerun for some
    years leaves the others as they are. Text such as geocodes is written as
    given, leading zeros included.
    """
    out = df.select(*(columns + (partition_by or []))) if columns else df
    w = out.write.mode("overwrite").option("header", True).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table replacing only the partitions present in ``df``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row, e.g. GeoJSON features."""
    lines.select(column).write.mode("overwrite").text(path)


def write_overrides(corrections: DataFrame, path: str) -> None:
    """Corrections in the form of the manual list: no header, a comma and a tab between fields."""
    tabbed = [F.concat(F.lit("\t"), F.coalesce(c, F.lit(""))).alias(c) for c in ("address", "geocode")]
    (corrections.select("permit_number", *tabbed).write.mode("overwrite")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """One whole text file, replaced if it exists."""
    fs, jpath, _ = _fs(spark, path)
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


POINTER = "_CURRENT"


def write_versioned(df: DataFrame, store: str) -> str:
    """Write a new version of a table and switch readers to it atomically.

    Each write goes to a fresh ``v-<id>`` folder; the pointer file naming the
    current version is then replaced by a rename, so readers see the old or
    the new table, never a mix. Earlier versions are kept.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/{version}")
    fs, _, jvm = _fs(spark, store)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/.{POINTER}-{version}")
    stream = fs.create(tmp, True)
    stream.write(bytearray(version.encode()))
    stream.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{POINTER}")
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(tmp, target, options)
    return version


def current_version(spark: SparkSession, store: str) -> str | None:
    fs, _, jvm = _fs(spark, store)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
    version = reader.readLine()
    reader.close()
    return version


def read_versioned(spark: SparkSession, store: str) -> DataFrame | None:
    """The current version of a versioned table, or None before the first write."""
    version = current_version(spark, store)
    return spark.read.parquet(f"{store.rstrip('/')}/{version}") if version else None


class BucketedTable:
    """A keyed table stored as hash buckets, upserted a few buckets at a time.

    Rows live in ``buckets`` groups by a hash of the key. An upsert rewrites
    only the buckets its keys fall in, into a fresh folder, and then replaces
    the manifest -- a small file naming each bucket's current folder -- by an
    atomic rename. Readers see the old or the new table, never a mix; the cost
    of a batch grows with the buckets it touches, not with the table. A
    replayed upsert of the same rows leaves the same table.
    """

    MANIFEST = "_MANIFEST"

    def __init__(self, spark: SparkSession, store: str, keys: list[str], buckets: int = 64, bucket_by=None):
        self.spark, self.store, self.keys, self.buckets = spark, store.rstrip("/"), list(keys), buckets
        self.bucket_by = bucket_by

    def _bucket(self):
        """Bucket of a row: ``bucket_by`` (a function returning a string
        column) when given, else a hash of the key."""
        if self.bucket_by is not None:
            return self.bucket_by()
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("string")

    def manifest(self) -> dict[str, str]:
        import json
        fs, _, jvm = _fs(self.spark, self.store)
        path = jvm.org.apache.hadoop.fs.Path(f"{self.store}/{self.MANIFEST}")
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        text = reader.readLine()
        reader.close()
        return dict(json.loads(text))

    def _write_manifest(self, manifest: dict[str, str]) -> None:
        import json
        fs, _, jvm = _fs(self.spark, self.store)
        tag = uuid.uuid4().hex[:12]
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.store}/.{self.MANIFEST}-{tag}")
        stream = fs.create(tmp, True)
        stream.write(bytearray(json.dumps(dict(sorted(manifest.items()))).encode()))
        stream.close()
        target = jvm.org.apache.hadoop.fs.Path(f"{self.store}/{self.MANIFEST}")
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, target, options)

    def read(self, schema, buckets: list[str] | None = None) -> DataFrame:
        """The current rows, optionally only of some buckets."""
        manifest = self.manifest()
        chosen = [v for b, v in manifest.items() if buckets is None or b in set(buckets)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.store}/{v}" for v in chosen])

    def upsert(self, changes: DataFrame, deletes: DataFrame | None = None) -> list[str]:
        """Replace rows by key with ``changes`` and drop the keys in
        ``deletes``; returns the buckets rewritten."""
        schema = changes.schema
        ch = changes.withColumn("_bucket", self._bucket())
        gone = deletes.select(*self.keys).withColumn("_bucket", self._bucket()) if deletes is not None else None
        names = ch.select("_bucket") if gone is None else ch.select("_bucket").union(gone.select("_bucket"))
        touched = sorted({r["_bucket"] for r in names.distinct().collect()})
        if not touched:
            return []
        current = self.read(schema, touched).withColumn("_bucket", self._bucket())
        replaced = ch.select(*self.keys)
        if gone is not None:
            replaced = replaced.unionByName(gone.select(*self.keys))
        replaced = replaced.distinct()
        cond = None
        for k in self.keys:
            c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            cond = c if cond is None else cond & c
        kept = current.join(replaced.select(*[F.col(k).alias(f"_r_{k}") for k in self.keys]), cond, "left_anti")
        version = f"v-{uuid.uuid4().hex[:12]}"
        merged = kept.unionByName(ch)
        # Rebalancing splits a large bucket over several tasks and files.
        merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(f"{self.store}/{version}")
        fs, _, jvm = _fs(self.spark, self.store)
        manifest = self.manifest()
        for b in touched:
            folder = f"{version}/_bucket={b}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.store}/{folder}")):
                manifest[b] = folder
            else:
                manifest.pop(b, None)
        self._write_manifest(manifest)
        return touched

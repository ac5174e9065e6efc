"""From raw documents to a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of the documents table; the last returns where each document's
token ids lie. `run` writes every stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.llm import decontaminate, line_quality, mixing, scoring, simhash
from permitflow.llm.queries import token_index, word_count
from permitflow.session import new_run_folder
from permitflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk, as learnt from the labelled documents.

    A null text is judged as an empty one, and repeated rows alike.
    """
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = line_quality.fit(*scoring.labelled_sample(docs, labels, 1600))
    return scoring.keep_texts(docs, model, 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id get one from a hash of their text, above all usual
    ids, so later stages can tell them apart. Of rows that share an id the one
    with the first text in order stays.
    """
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    same_id = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last(), *[c for c in docs.columns if c not in ("doc_id", "text")])
    place = "_".join(["place", *docs.columns])  # longer than any column's name, so it replaces none
    docs = (docs.withColumn("doc_id", F.coalesce("doc_id", from_text)).withColumn(place, F.row_number().over(same_id))
            .where(F.col(place) == 1).select(*docs.columns))
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("id = group_id").select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more. Null and empty texts stay."""
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    bad = found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("id").alias("doc_id"))
    return docs.join(bad, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    Documents without words, null texts among them, add nothing to any share. A
    null source is one of its own. Ids must be unique, as the stage for
    near-duplicates leaves them.
    """
    mixed = mixing.mix(docs.select("doc_id", "source", word_count("text").alias("size")), "size")
    copies = mixed.where("copies > 0").select(F.col("id").alias("doc_id"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return docs.join(copies.select("doc_id"), "doc_id").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix and list them."""
    return token_index(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Corpus jobs over a data folder: each takes ``(spark, root)`` and returns
one row per document, page or conversation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.llm import chat, decontaminate, line_quality, mixing, pages, phrases, repeats, resampling, rules, scoring, simhash, token_counts, tokens, toxicity
from permitflow.session import new_run_folder
from permitflow.sources.tables import read_table


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that occur in 13-word passages of the benchmark."""
    found = decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and list what the files hold."""
    return token_index(read_table(spark, root, "documents"))


def token_index(docs: DataFrame) -> DataFrame:
    """Position, length and checksum of every document's ids, read from freshly written token files."""
    path = f"{new_run_folder(docs.sparkSession, 'tokens')}/ids"
    tokens.write_token_files(docs, path)
    found = tokens.documents_of(tokens.read_token_files(docs.sparkSession, path))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mixing.mix(docs, "size")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "rate")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass basic length and repetition limits and the rules proven on labelled documents."""
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    judged = rules.apply_rules(read_table(spark, root, "documents"), labels)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & (F.size("broken") == 0)).alias("kept"), "broken")


def _scored(spark: SparkSession, root: str, fit: Callable, label: str, held_out: Column, sample: int) -> DataFrame:
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    model = fit(*scoring.labelled_sample(docs, labels, sample))
    return (scoring.score_texts(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_part(parts: int) -> Column:
    """A fixed part number of every document, to set some aside from learning; 0 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    return _scored(spark, root, line_quality.fit, "quality", document_part(3) == 1, 1600)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    return _scored(spark, root, toxicity.fit, "toxic", document_part(5) == 0, 3000)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = pages.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"), "html")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Write conversations as packed training text and digest what reading it back gives."""
    path = f"{new_run_folder(turns.sparkSession, 'chats')}/packs"
    chat.format_chats(turns).write.parquet(path)
    found = chat.read_chats(turns.sparkSession.read.parquet(path))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return found.select(F.col("id").cast(turns.schema["conv_id"].dataType).alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.char_length(learnt).cast("long").alias("loss_chars"),
                        F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 50-byte passages that an earlier one has."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048."""
    found = token_counts.count_tokens(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    found = resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def phrases_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose words most belong together."""
    return phrases.find_phrases(read_table(spark, root, "documents"))

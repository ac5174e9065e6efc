"""Quality rules whose cutoffs keep false rejections under control.

Each rule rejects documents whose value of one measure is above a cutoff.
Cutoffs come from documents that people have labelled: going from the most
lenient cutoff to stricter ones, a rule moves on while an exact binomial test
still shows that it rejects at most its share of the good documents. The test
level is divided among all rules and strata, so with the chosen confidence no
stratum loses more than the allowed part of its good documents.

Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions._bind import let
from permitflow.session import materialize

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
# Rules: column of `measures` and the cutoffs tried, from lenient to strict.
RULES: dict[str, Sequence[float]] = {
    "symbols_per_word": (3.0, 2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_words": (0.3, 0.25, 0.2, 0.15, 0.1),
    "repeated_lines": (0.5, 0.4, 0.3, 0.2, 0.1),
    "letters_in_upper_case": (0.9, 0.7, 0.5, 0.3, 0.2),
    "word_length": (30.0, 20.0, 15.0, 12.0, 10.0),
}


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice, each counted once.

    Windows compare by a 64-bit hash. Sorting them with their positions puts
    equal windows side by side; the covered words then follow from the gaps
    between the repeated windows' positions.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.struct(F.xxhash64(F.slice(h, i, WINDOW)).alias("h"), i.alias("i"))))

    def positions(ordered: Column) -> Column:
        same = lambda k, other: F.get(ordered, other)["h"].eqNullSafe(F.get(ordered, k)["h"])
        return F.array_sort(F.transform(F.filter(
            F.transform(ordered, lambda x, k: F.struct(x["i"].alias("i"), (same(k, k - 1) | same(k, k + 1)).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"]))

    covered = let(let(F.array_sort(windows), positions), lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(1 - WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(i - seen["last"], F.lit(WINDOW))).alias("n"), i.alias("last")), lambda seen: seen["n"]))
    return F.when(F.size(words) > WINDOW, covered).otherwise(0)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts of every whole text, and from them the values that rules judge."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = lambda c: F.char_length(c).cast("long")
    own = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text.alias("text"),
                      F.array_remove(F.split(text, SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    counts = own.select(
        "id", "stratum", F.size("words").cast("long").alias("n_words"),
        length(F.array_join("words", "")).alias("word_chars"),
        (length(F.col("text")) - length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("twice"))).alias("lines"),
        let(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        (length(F.col("text")) - length(F.regexp_replace("text", r"[A-Z]", ""))).alias("n_upper"))
    words = F.greatest("n_words", F.lit(1))
    return counts.select(
        "id", "stratum", "n_words", "word_chars", "n_symbols", F.col("lines.twice").cast("long").alias("n_dup_lines"), "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"), (F.col("n_repeat_words") / words).alias("repeated_words"),
        (F.col("lines.twice") / F.greatest("lines.n", F.lit(1))).alias("repeated_lines"),
        (F.col("n_upper") / F.greatest("word_chars", F.lit(1))).alias("letters_in_upper_case"), (F.col("word_chars") / words).alias("word_length"))


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(n, rate); 1 where it is above one half anyway.

    Terms are added up by their logarithms, from no rejection onwards.
    """
    odds = math.log(rate) - math.log1p(-rate)
    start = F.struct((n * math.log1p(-rate)).alias("term"), F.exp(n * math.log1p(-rate)).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(1).cast("long"), rejected), start, lambda seen, k: let(
        seen["term"] + F.log((n - k + 1) / k) + odds, lambda term: F.struct(term.alias("term"), (seen["sum"] + F.exp(term)).alias("sum"))),
        lambda seen: seen["sum"])
    return F.when(rejected > n * rate, 1.0).when(rejected == 0, F.exp(n * math.log1p(-rate))).otherwise(total)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = 0.05, confidence: float = 0.95,
                   rules: dict[str, Sequence[float]] = RULES) -> DataFrame:
    """One row per stratum and rule with a proven cutoff: ``(stratum, rule, cutoff)``.

    ``labels`` has ``id`` and ``good`` (boolean). A stratum with too few good
    labels to prove anything gets no cutoff, so its documents are kept.
    """
    good = measured.join(labels.where("good").select("id"), "id")
    tried = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(float(cutoff)).alias("cutoff"),
                               (F.col(rule) > cutoff).cast("long").alias("over"))
                      for rule, cutoffs in rules.items() for step, cutoff in enumerate(cutoffs)])
    totals = (good.select("stratum", F.explode(tried).alias("t")).groupBy("stratum", "t.rule", "t.step", "t.cutoff")
              .agg(F.count("*").alias("n"), F.sum("t.over").alias("rejected")))
    strata = F.size(F.collect_set(F.struct("stratum")).over(Window.partitionBy()))
    level = (1 - confidence) / (len(rules) * strata)
    passed = binomial_tail(F.col("rejected"), F.col("n"), false_rejection / len(rules)) <= level
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    return (totals.withColumn("passed", passed).withColumn("passed", F.min("passed").over(so_far)).where("passed")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                false_rejection: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """The measures of every document, the rules it breaks and ``cutoffs`` it was held to.

    ``broken`` lists rules whose measure is above the proven cutoff of the
    document's stratum; null is a stratum of its own. Null and empty texts have
    all counts 0 and break no rule. Repeated rows each keep their row.
    """
    measured = materialize(measures(docs, id_col, text_col, stratum_col))
    cutoffs = materialize(choose_cutoffs(measured, labels, false_rejection, confidence).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    judged = measured.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    over = F.array_compact(F.array(*[F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]))
    return judged.withColumn("broken", over)

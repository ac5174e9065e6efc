"""Learned estimates where the fixed rules give no answer.

* ``predict_missing_dwellings``: city lines whose dwelling cell is empty or
  unreadable get a dwelling class (none, single, duplex, multi) learned from
  type code, construction type and description of the lines that have one.
  A second model, of the same inputs, gives the count of buildings of three or more.
* ``classify_county_descriptions``: county descriptions with no unit keyword
  get a unit class learned from the descriptions the keyword rule labels, with
  the keyword itself taken out, and from outbuildings and repairs, which hold none.

City lines that teach the same are fitted as one line with a weight, and their
words are read once.

Both train Spark ML pipelines (distributed fitting, no data on the driver)
and hold out a deterministic hash split for an accuracy check.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import Binarizer, ElementwiseProduct, HashingTF, IndexToString, OneHotEncoder, SQLTransformer, \
    StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.constants import HOME_WORDS, NO_DWELLING_WORDS, UNIT_KEYWORD_ORDER
from permitflow.operators.clean import with_line_fields
from permitflow.operators.county import COUNTY_CORE, NEW_CONSTRUCTION, nullify_tokens
from permitflow.operators.regions import dwelling_class
from permitflow.functions.text import keyword_units, unit_keyword
from permitflow.session import materialize

CLASS_DWELLINGS = {"none": 0, "single": 1, "duplex": 2}


def is_held_out(key: str, percent: int = 20) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def held_out(df: DataFrame, key: str, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split on a hash of ``key``."""
    return df.where(~is_held_out(key, percent)), df.where(is_held_out(key, percent))


def _text_features(input_col: str, prefix: str, buckets: int) -> list:
    return [
        SQLTransformer(statement=f"SELECT *, filter(split(lower({input_col}), '[^a-z0-9]+'), t -> t != '') AS {prefix}_tok FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, concat({prefix}_tok, transform(slice({prefix}_tok, 2, size({prefix}_tok)), "
                                 f"(t, i) -> concat({prefix}_tok[i], ' ', t))) AS {prefix}_terms FROM __THIS__"),
        HashingTF(inputCol=f"{prefix}_terms", outputCol=f"{prefix}_tf", numFeatures=buckets),
    ]


def city_training_lines(lines: DataFrame) -> DataFrame:
    """City lines with model inputs, a class label where the count is known,
    and whether the count is missing or unreadable."""
    df = with_line_fields(lines)
    known = F.col("readable") & F.col("number_of_dwellings").isNotNull()
    label = F.when(known, F.coalesce(dwelling_class(F.col("dwellings")), F.lit("none")))
    return df.select(
        "src_file", "src_row", "permit_number", "number_of_dwellings", "code",
        F.concat(F.lit("code:"), F.col("code")).alias("code_name"),
        F.concat(F.lit("type:"), F.coalesce(F.col("construction_type"), F.lit("unknown"))).alias("construction"),
        F.coalesce(F.col("work_description"), F.lit("")).alias("description"),
        label.alias("label_class"), F.when(known, F.col("dwellings")).alias("units"), (~known).alias("to_predict"))


def _fit(pipeline: Pipeline, train: DataFrame):
    """Index the class labels, then fit the feature and model stages; the
    returned pair scores unlabelled rows too."""
    labels = StringIndexer(inputCol="label_class", outputCol="label", handleInvalid="skip").fit(train)
    return labels, pipeline.fit(labels.transform(train))


def weighted_lines(data: DataFrame) -> DataFrame:
    """The different lines with a known count; ``weight`` says how many rows are alike."""
    return (data.where(~F.col("to_predict"))
            .groupBy("code_name", "construction", "description", "label_class", "units", is_held_out("permit_number").alias("held_out"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _indexer(rows: DataFrame, column: str, output: str, invalid: str = "keep") -> StringIndexerModel:
    """Numbers the values of a column of weighted rows, the commonest first."""
    values = rows.groupBy(column).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), column).collect()
    return StringIndexerModel.from_labels([v[0] for v in values], inputCol=column, outputCol=output, handleInvalid=invalid)


def _rarity(rows: DataFrame, terms: str, output: str, least: int = 2) -> ElementwiseProduct:
    """Inverse document frequency over weighted rows; terms of fewer than ``least`` rows count nothing."""
    present = Binarizer(inputCol=terms, outputCol="present").transform(rows)
    total, having = present.select(F.sum("weight"), Summarizer.normL1(F.col("present"), F.col("weight").cast("double"))).first()
    scale = [math.log((total + 1) / (n + 1)) if n >= least else 0.0 for n in having.toArray().tolist()]
    return ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol=terms, outputCol=output)


def dwellings_pipeline(train: DataFrame) -> Pipeline:
    """Model of the dwelling class for weighted rows with term counts ``desc_tf``."""
    return Pipeline(stages=[
        _indexer(train, "code_name", "code_ix"),
        _indexer(train, "construction", "cons_ix"),
        OneHotEncoder(inputCols=["code_ix", "cons_ix"], outputCols=["code_vec", "cons_vec"], handleInvalid="keep"),
        _rarity(train, "desc_tf", "desc_idf"),
        VectorAssembler(inputCols=["code_vec", "cons_vec", "desc_idf"], outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.01, family="multinomial", weightCol="weight"),
    ])


def _mean(value: Column, where: Column | bool = True) -> Column:
    """Mean over the weighted rows that meet a condition; null without any."""
    where = F.lit(where) if isinstance(where, bool) else where
    return F.sum(F.when(where, value * F.col("weight"))) / F.sum(F.when(where, F.col("weight")))


def predict_missing_dwellings(lines: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Predicted dwelling class and count for lines whose count is missing or
    unreadable, and how well held-out lines with known counts were met:
    ``accuracy`` of the class, and for buildings of three or more the mean
    ``count_error`` next to ``median_error``, that of always guessing the median."""
    data = city_training_lines(lines)
    terms = PipelineModel(stages=_text_features("description", "desc", 1 << 12))
    known = materialize(terms.transform(weighted_lines(data)).drop("description", "desc_tok", "desc_terms"))
    train, test = known.where(~F.col("held_out")), known.where("held_out")
    labels = _indexer(train, "label_class", "label", "skip")
    model = dwellings_pipeline(train).fit(labels.transform(train))
    tested = model.transform(labels.transform(test))

    several = F.col("label_class") == "multi"
    large = PipelineModel(model.stages[:-1]).transform(train.where(several)).select("features", "weight", F.log("units").alias("log_units"))
    most = large.agg(F.max("log_units")).first()[0]
    count, median = F.lit(3.0), 3.0
    if most is not None:
        # Counts spread over orders of magnitude, so their logarithm is fitted.
        sizes = LinearRegression(labelCol="log_units", predictionCol="log_count", regParam=0.1, weightCol="weight").fit(large)
        each = train.where(several).select(F.explode(F.array_repeat("units", F.col("weight").cast("int"))).alias("units"))
        median = each.select(F.percentile_approx("units", 0.5)).first()[0]
        tested, count = sizes.transform(tested), F.exp(F.least(F.col("log_count"), F.lit(float(most))))
    count = F.greatest(F.round(count), F.lit(3)).cast("int")
    met = tested.select(_mean((F.col("prediction") == F.col("label")).cast("double")),
                        *[_mean(F.abs(F.col("units") - guess), several) for guess in (count, F.lit(median))]).first()
    quality = {k: float("nan") if v is None else float(v) for k, v in zip(("accuracy", "count_error", "median_error"), met)}

    to_label = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=list(labels.labels))
    scored = to_label.transform(model.transform(terms.transform(data.where(F.col("to_predict")))))
    if most is not None:
        scored = sizes.transform(scored)
    mapping = F.create_map(*[x for k, v in CLASS_DWELLINGS.items() for x in (F.lit(k), F.lit(v))])
    return scored.select(
        "src_file", "src_row", "permit_number", "number_of_dwellings", "code", "predicted_class",
        F.coalesce(F.try_element_at(mapping, F.col("predicted_class")), count).cast("int").alias("predicted_dwellings"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence")), quality


def county_descriptions(extracts: DataFrame) -> DataFrame:
    """New-construction county rows with the class they teach.

    That is the keyword rule's. Without a keyword, names of homes teach ``single``
    and outbuildings and repairs ``none``; all others have no class. An ``sf`` after a
    number or inside a word is no keyword here. ``to_predict`` marks rows the
    keyword rule cannot read. ``masked`` is the description without keywords, which
    must not teach themselves, and without what a home comes with.
    """
    df = nullify_tokens(extracts, skip=("extract",)).dropna(how="all", subset=COUNTY_CORE)
    df = df.where((F.col("type_of_work") == NEW_CONSTRUCTION) & F.col("description").isNotNull())
    plain = F.regexp_replace(F.lower("description"), r"[0-9]+ *sf\b|\b[a-z]+sf[a-z]*", " ")
    kw = unit_keyword(plain)
    label = (F.when(kw == "multi", F.lit("multi")).when(kw.isNotNull(), dwelling_class(keyword_units(kw)))
             .when(plain.rlike(rf"\b({'|'.join(NO_DWELLING_WORDS)})"), F.lit("none"))
             .when(plain.rlike(rf"\b({'|'.join(HOME_WORDS)})"), F.lit("single")))
    masks = rf"({'|'.join(UNIT_KEYWORD_ORDER)})|\b(w/|with\b|and\b).*"
    return df.select("extract", "permit_id", "description", label.alias("label_class"), unit_keyword("description").isNull().alias("to_predict"),
                     F.regexp_replace(plain, masks, " ").alias("masked"))


def county_pipeline(buckets: int = 1 << 12) -> Pipeline:
    return Pipeline(stages=[
        *_text_features("masked", "desc", buckets),
        NaiveBayes(featuresCol="desc_tf", modelType="multinomial", smoothing=1.0),
    ])


def classify_county_descriptions(extracts: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Unit class for county descriptions the keyword rule cannot read, and the
    held-out ``accuracy`` next to ``majority``, that of always naming the commonest class."""
    data = county_descriptions(extracts)
    train, test = held_out(data.where(F.col("label_class").isNotNull()), "permit_id")
    labels, model = _fit(county_pipeline(), train)
    names = list(labels.labels)
    met = model.transform(labels.transform(test)).select(
        F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg((F.col("label") == 0).cast("double"))).first()
    quality = {k: float("nan") if v is None else float(v) for k, v in zip(("accuracy", "majority"), met)}
    scored = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=names).transform(
        model.transform(data.where("to_predict")))
    return scored.select("extract", "permit_id", "description", "predicted_class",
                         F.array_max(vector_to_array(F.col("probability"))).alias("confidence")), quality

"""Score landed lines for how likely they are junk or bot records.

Features come only from the line text and its parsed record (never from ids
or positions), are built with column expressions, and feed a Spark ML
logistic regression trained on the reviewers' majority verdicts.  Training
and scoring are distributed; the fitted pipeline is saved so later runs can
score new lines without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.times import event_time
from rowgate.operators.joins import join_dimension
from rowgate.operators.sequence import materialize
from rowgate.plans.common import lines
from rowgate.session import read_table, run_folder
from rowgate.sources.records import parse_records


def _flag(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def line_features(line_table: DataFrame) -> DataFrame:
    """``line_id`` plus numeric features of every non-blank line."""
    recs = parse_records(line_table.select("line_id", "line", F.col("line").alias("_text")))
    name, office, age = F.col("name"), F.col("office"), F.col("age")
    text = F.col("_text")
    feats = {
        "corrupt": F.col("corrupt_text").isNotNull(),
        "id_null": F.col("id").isNull(),
        "name_null": name.isNull(),
        "name_empty": name == "",
        "name_len": F.log1p(F.coalesce(F.char_length(name), F.lit(0)).cast("double")),
        "name_one_word": ~name.contains(" "),
        "name_lower": name.rlike(r"^[\p{Ll}]+$"),
        "name_digits": name.rlike(r"\d"),
        "name_symbols": name.rlike(r"[^\p{L}\s'.-]"),
        "name_repeat": name.rlike(r"(.)\1\1"),
        "name_no_vowel": ~F.lower(name).rlike(r"[aeiouyáéíóúäëïöü]"),
        "name_padded": name.rlike(r"^\s|\s$"),
        "age_null": age.isNull(),
        "age_bad": (age < 0) | (age > 120),
        "age_zero": age == 0,
        "office_null": office.isNull(),
        "office_blank": office.rlike(r"^\s*$"),
        "office_odd": ~office.rlike(r"^\s*[A-Za-z]{3}\s*$"),
        "office_lower": office.rlike(r"\p{Ll}"),
        "ts_null": F.col("ts").isNull(),
        "time_null": event_time(F.col("ts")).isNull(),
        "addr_null": F.col("addr").isNull(),
        "line_len": F.log1p(F.char_length(text).cast("double")),
        "extra_keys": text.rlike(r'"(nickname|notes|tags|dt|arraycoderrorbyfield)"'),
        "compact": ~text.contains('": '),
    }
    return recs.select("line_id", *[_flag(c).alias(k) for k, c in feats.items()])


FEATURE_COLUMNS = [
    "corrupt", "id_null", "name_null", "name_empty", "name_len", "name_one_word", "name_lower",
    "name_digits", "name_symbols", "name_repeat", "name_no_vowel", "name_padded", "age_null",
    "age_bad", "age_zero", "office_null", "office_blank", "office_odd", "office_lower", "ts_null",
    "time_null", "addr_null", "line_len", "extra_keys", "compact",
]


def majority_labels(reviews: DataFrame) -> DataFrame:
    """Per reviewed line the majority verdict (junk = 1); tied lines are left out."""
    votes = reviews.groupBy("line_id").agg(
        F.count(F.when(F.col("verdict") == "junk", 1)).alias("junk"), F.count(F.lit(1)).alias("n")
    )
    return votes.filter(F.col("junk") * 2 != F.col("n")).select(
        "line_id", (F.col("junk") * 2 > F.col("n")).cast("double").alias("label")
    )


def junk_pipeline() -> Pipeline:
    """Assemble, scale and fit a logistic regression (deterministic for a given input)."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, lr])


def fit_stored(training: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fit the pipeline, save it under ``model_dir`` (default: a fresh folder) and return the saved model.

    A model that was just fitted also holds its training summary and, through that, the session.  Tasks
    can't be sent such a model once any query of the session has observed its rows.
    """
    model_dir = model_dir or f"{run_folder(training.sparkSession, 'junk-model')}/model"
    junk_pipeline().fit(training).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def fit_junk_model(features: DataFrame, labels: DataFrame, model_dir: str | None = None) -> PipelineModel:
    return fit_stored(features.join(labels, "line_id"), model_dir)


def cross_validated_auc(features: DataFrame, labels: DataFrame, folds: int = 5, seed: int = 42) -> float:
    """Area under ROC of out-of-fold scores: each line scored by a model trained without its fold."""
    labeled = features.join(labels, "line_id").withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(folds))
    ).persist()
    parts = []
    for k in range(folds):
        model = fit_stored(labeled.filter(F.col("_fold") != k))
        parts.append(model.transform(labeled.filter(F.col("_fold") == k)).select("label", "rawPrediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(out)
    labeled.unpersist()
    return auc


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("line_id", vector_to_array(F.col("probability"))[1].alias("p_junk"))


def junk_line_classifier(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Train on reviewer verdicts, save the model, and score every non-blank line.

    ``seed`` only names the fold split used by ``cross_validated_auc``; the
    fitted model and its scores do not depend on randomness.  Only reviewed lines
    are kept for training; all lines are scored as they are read.
    """
    every = lines(spark, tables_dir)
    labels = majority_labels(read_table(spark, tables_dir, "review_labels"))
    reviewed = materialize(line_features(join_dimension(every, labels.select("line_id"), "line_id", "left_semi")), "reviewed-lines")
    return score_lines(fit_junk_model(reviewed, labels, model_dir), line_features(every))

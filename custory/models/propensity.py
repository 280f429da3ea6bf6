"""Predict which customers will provide a new phone number, using logistic regression on their past activity."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_DAY, instant, to_micros
from custory.operators.events import extract_phone_digits, drop_null_keys
from custory.plans.staging import stage
from custory.sources.tables import Table

HORIZON_DAYS = 30


def build_activity_features(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Build (record_key, features) for each key with an update before `as_of`, using only those updates.

    Counts and tenure are log-transformed so the model can learn rates, which generalise from the short training
    history to the longer history used for scoring.
    """
    age_days = (to_micros(as_of) - F.unix_micros("record_ts")) / MICROS_PER_DAY
    history_df = drop_null_keys(updates).where(F.col("record_ts") < instant(as_of))
    deduplicated_df = history_df.select(
        "record_key",
        "seq",
        extract_phone_digits().alias("phone"),
        age_days.alias("age"),
    ).distinct()
    phone_count = F.count_distinct("phone")
    active_days = F.count_distinct(F.floor("age"))
    features = F.array(
        F.log(F.count("*")),
        F.log(active_days),
        F.log1p(phone_count),
        (phone_count == 0).cast("double"),
        F.log1p(F.max("age")),
    )
    return deduplicated_df.groupBy("record_key").agg(
        array_to_vector(features).alias("features")
    )


def add_labels(
    features_df: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Add `label`: 1 if a phone number first appears for the key within the horizon starting at `as_of`, else 0."""
    horizon_end = instant(as_of + timedelta(days=HORIZON_DAYS))
    phones_df = updates.where(F.col("record_ts") < horizon_end).select(
        "record_key", extract_phone_digits().alias("phone"), "record_ts"
    )
    first_seen_df = (
        phones_df.dropna()
        .groupBy("record_key", "phone")
        .agg(F.min("record_ts").alias("record_ts"))
    )
    positives_df = first_seen_df.where(F.col("record_ts") >= instant(as_of)).select(
        "record_key", F.lit(1.0).alias("label")
    )
    return features_df.join(positives_df.distinct(), "record_key", "left").fillna(
        {"label": 0.0}
    )


def score_customers(updates: DataFrame, as_of: datetime, output_path: str) -> DataFrame:
    """Score all keys at `as_of` with the model that `train_propensity_model` saved under `output_path`."""
    model = LogisticRegressionModel.load(
        Table(updates.sparkSession, f"{output_path}/model").exported()
    )
    scored_df = model.transform(build_activity_features(updates, as_of))
    return scored_df.select(
        "record_key", vector_to_array("probability")[1].alias("probability")
    )


def train_propensity_model(
    updates: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train the model and return each key's `probability` of a new phone number within the horizon from `cutoff`.

    Training labels come from the horizon ending at the cutoff. Writes model, scores and report under `output_path`;
    the report contains the ROC AUC against actual outcomes. If there is too little history to train on, no model is
    saved and every key scores 0.5.
    """
    spark = updates.sparkSession
    train_as_of = cutoff - timedelta(days=HORIZON_DAYS)
    train_df = stage(
        add_labels(build_activity_features(updates, train_as_of), updates, train_as_of)
    )
    if train_df.isEmpty():
        scores_df = build_activity_features(updates, cutoff).select(
            "record_key", F.lit(0.5).alias("probability")
        )
    else:
        model = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=25, tol=1e-5
        ).fit(train_df)
        Table(spark, f"{output_path}/model").export(model.save)
        scores_df = score_customers(updates, cutoff, output_path)

    scores_df = Table(spark, f"{output_path}/scores").publish(scores_df)
    outcomes_df = stage(add_labels(scores_df, updates, cutoff))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        outcomes_df
    )
    has_both_classes = F.min("label") < F.max("label")
    Table(spark, f"{output_path}/report").publish(
        outcomes_df.agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("label") == 1).alias("changers"),
            F.when(has_both_classes, roc_auc).alias("area_under_roc"),
        )
    )
    return scores_df

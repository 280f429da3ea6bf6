"""Classify why two customers share a phone number, using a model trained on staff verdicts for earlier alerts."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_DAY, instant
from custory.models.accounts import best_similarity, describe_accounts
from custory.operators.events import extract_phone_digits, drop_null_keys
from custory.plans.skew import find_hot_keys, lookup
from custory.plans.staging import stage
from custory.session import get_shuffle_partitions
from custory.sources.tables import Table

_COMPARISON_COLUMNS = ("first_names", "last_names", "mailboxes", "addresses")
# Valid feature values are non-negative, so trees can isolate this sentinel with a split.
_MISSING_FEATURE_VALUE = -1.0


def build_pair_features(pairs_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Build (review_id, features) from rows of review_id, phone_digits, key_a and key_b.

    Per-account features are reduced to their min and max over the pair, so the order of the keys does not matter.
    """
    accounts_df = stage(describe_accounts(updates)).withColumn(
        "domain", F.substring_index(F.get("addresses", 0), "@", -1)
    )
    domain_counts_df = accounts_df.groupBy("domain").agg(
        F.count("*").alias("domain_accounts")
    )
    phones_df = (
        drop_null_keys(updates)
        .select("record_key", extract_phone_digits().alias("phone_digits"), "record_ts")
        .dropna()
    )
    phone_usage_df = phones_df.groupBy("record_key", "phone_digits").agg(
        F.min("record_ts").alias("first_use"), F.max("record_ts").alias("last_use")
    )
    phone_counts_df = phone_usage_df.groupBy("phone_digits").agg(
        F.count("*").alias("number_accounts")
    )

    pair_accounts_df = pairs_df.select(
        "review_id",
        "phone_digits",
        F.explode(F.array("key_a", "key_b")).alias("record_key"),
    )
    hot_record_keys = find_hot_keys(pair_accounts_df, ["record_key"])
    hot_phones = find_hot_keys(pair_accounts_df, ["phone_digits"])
    enriched_df = hot_record_keys.join(
        pair_accounts_df,
        lookup(accounts_df, domain_counts_df, ["domain"], "left"),
        "left",
    )
    enriched_df = hot_phones.join(
        hot_record_keys.join(
            enriched_df, phone_usage_df, "left", also_on=["phone_digits"]
        ),
        phone_counts_df,
        "left",
    )

    def days_between(start: Column | str, end: Column | str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY

    account_features = [
        F.col("update_count"),
        F.col("phone_updates"),
        F.col("domain_accounts") / accounts_df.count(),
        days_between("opened_at", "first_use"),
        days_between("first_use", "last_use"),
        (F.try_element_at("numbers", F.lit(-1)) == F.col("phone_digits")).cast("int"),
    ]
    agg_exprs = [
        *(
            agg_func(feature)
            for feature in account_features
            for agg_func in (F.min, F.max)
        ),
        F.count("first_use"),
        F.max("number_accounts"),
        days_between(F.min("opened_at"), F.max("opened_at")),
        days_between(F.min("first_use"), F.max("first_use")),
        F.greatest(days_between(F.min("last_use"), F.max("first_use")), F.lit(0)),
    ]
    aggregated_df = enriched_df.groupBy("review_id").agg(
        F.array(
            *(
                F.coalesce(expr.cast("double"), F.lit(_MISSING_FEATURE_VALUE))
                for expr in agg_exprs
            )
        ).alias("figures"),
        F.collect_list(F.struct(*_COMPARISON_COLUMNS)).alias("both"),
    )
    similarities = F.array(
        *(
            best_similarity(F.col("both")[0][name], F.col("both")[1][name])
            for name in _COMPARISON_COLUMNS
        )
    )
    return aggregated_df.select(
        "review_id",
        array_to_vector(F.concat(similarities, "figures")).alias("features"),
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a random forest to rows of review_id, features and verdict."""
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order to make training reproducible.
    repartitioned_df = train_df.repartition(
        get_shuffle_partitions(train_df.sparkSession), "review_id"
    )
    label_indexer = StringIndexer(
        inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc"
    )
    forest = RandomForestClassifier(numTrees=40, maxDepth=7, seed=0)
    return Pipeline(stages=[label_indexer, forest]).fit(
        repartitioned_df.sortWithinPartitions("review_id")
    )


def predict(features_df: DataFrame, output_path: str) -> DataFrame:
    """Predict a verdict and its probability for each `build_pair_features` row, using the model under `output_path`."""
    label_indexer, forest = PipelineModel.load(
        Table(features_df.sparkSession, f"{output_path}/model").exported()
    ).stages
    return forest.transform(features_df).select(
        "review_id",
        F.lit(list(label_indexer.labels))[F.col("prediction").cast("int")].alias(
            "predicted"
        ),
        F.least(F.array_max(vector_to_array("probability")), F.lit(1.0)).alias(
            "confidence"
        ),
    )


def score_pairs(pairs_df: DataFrame, updates: DataFrame, output_path: str) -> DataFrame:
    """Predict verdicts for new alerts with the model that `train_verdict_model` saved under `output_path`."""
    return predict(build_pair_features(pairs_df, updates), output_path)


def train_verdict_model(
    reviews: DataFrame, updates: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train on verdicts given before `cutoff` and predict verdicts for all reviews from `cutoff` onwards.

    Writes model, predictions and report under `output_path`; the report contains the accuracy on held-out verdicts.
    If there is no training data, no model is saved and the predictions are null.
    """
    spark = reviews.sparkSession
    is_holdout = F.col("reviewed_at") >= instant(cutoff)
    examples_df = stage(
        build_pair_features(reviews, updates).join(reviews, "review_id")
    )
    train_df = examples_df.where(~is_holdout).dropna(subset="verdict")
    holdout_df = examples_df.where(is_holdout)
    if train_df.isEmpty():
        null_cols = {
            "predicted": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        predictions_df = holdout_df.select("review_id").withColumns(null_cols)
    else:
        Table(spark, f"{output_path}/model").export(train(train_df).save)
        predictions_df = predict(holdout_df, output_path)

    predictions_df = Table(spark, f"{output_path}/predictions").publish(predictions_df)
    evaluation_df = predictions_df.join(
        holdout_df.dropna(subset="verdict"), "review_id"
    )
    accuracy = F.avg(F.col("predicted").eqNullSafe(F.col("verdict")).cast("int"))
    Table(spark, f"{output_path}/report").publish(
        evaluation_df.agg(F.count("*").alias("reviews"), accuracy.alias("accuracy"))
    )
    return predictions_df

"""Predict a lot's property type from its title alone, using naive Bayes over unigrams and bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import top_n_per_key, join_lookup_table
from lotatlas.functions.assets import first_asset_type
from lotatlas.models.regression import exact_sum, is_held_out
from lotatlas.operators.lots import get_latest_details
from lotatlas.workspace import stage

_SMOOTHING = 0.1


def _title_terms() -> Column:
    """Return the distinct unigrams and bigrams of a title, with every number normalized to 0.

    Bigrams capture compounds such as 'rumah toko', which means a shop rather than a house ('rumah').
    """
    text = F.regexp_replace(
        F.regexp_replace(F.lower("title"), r"[^\p{L}0-9]+", " "), "[0-9]+", "0"
    )
    unigrams = F.regexp_extract_all(text, F.lit("[^ ]+"), 0)
    bigrams = F.regexp_extract_all(text, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+))."), 1)
    return F.array_distinct(F.concat(unigrams, bigrams))


def _predict_labels(
    titles_df: DataFrame, train_df: DataFrame, label_stats_df: DataFrame
) -> DataFrame:
    """Predict the most likely `category` per distinct title, among labels seen in training with any of its terms.

    The model is a sparse table of counts per (label, term), so it scales to any number of either. All terms never
    seen with a given label share the same smoothed likelihood and need no rows.
    """
    term = F.explode(_title_terms()).alias("term")
    term_counts_df = stage(
        train_df.select("label", term).groupBy("label", "term").count(), "terms"
    )
    vocab_df = term_counts_df.select("term").distinct()
    unseen_log_prob = F.log(
        _SMOOTHING / (F.col("uses") + _SMOOTHING * vocab_df.count())
    )
    terms_df = titles_df.select("title_id", term)
    vocab_hits_df = (
        join_lookup_table(terms_df, vocab_df, ["term"], "left_semi")
        .groupBy("title_id")
        .agg(F.count("*").alias("known"))
    )
    log_ratios = join_lookup_table(terms_df, term_counts_df, ["term"], "inner").groupBy(
        "title_id", "label"
    )
    log_ratios = log_ratios.agg(
        exact_sum(F.log1p(F.col("count") / _SMOOTHING)).alias("gain")
    )
    candidates_df = join_lookup_table(
        log_ratios, label_stats_df, ["label"], "inner"
    ).join(vocab_hits_df, "title_id")
    score = F.log("lots") + F.col("known") * unseen_log_prob + F.col("gain")
    return top_n_per_key(
        candidates_df, ["title_id"], [score.desc(), "label"], 1
    ).selectExpr("title_id", "label AS category")


def classify_titles(lots_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Predict a `category` for every lot, using the first asset's type in the latest detail as the training `label`.

    Titles with no in-vocabulary terms fall back to the most frequent label.
    """
    labels_df = get_latest_details(details_df, first_asset_type().alias("label"))
    df = lots_df.select("lot_id", is_held_out().alias("held_out"), "title").join(
        labels_df, "lot_id", "left"
    )
    df = stage(df.withColumn("title_id", F.xxhash64(F.lower("title"))), "titles")
    train_df = df.filter("NOT held_out AND label IS NOT NULL")
    label_stats_df = train_df.groupBy("label").agg(
        F.count("*").alias("lots"), F.sum(F.size(_title_terms())).alias("uses")
    )
    label_stats_df = stage(label_stats_df, "labels")
    predictions_df = _predict_labels(
        df.select("title_id", "title").dropDuplicates(["title_id"]),
        train_df,
        label_stats_df,
    )
    majority_label = label_stats_df.agg(
        F.min_by("label", F.struct(-F.col("lots"), "label"))
    ).scalar()
    classified_df = join_lookup_table(df, predictions_df, ["title_id"])
    return classified_df.select(
        "lot_id",
        "held_out",
        "label",
        F.coalesce("category", majority_label).alias("category"),
    )


def accuracy_per_label(predictions_df: DataFrame) -> DataFrame:
    """Return the number of held-out lots and the fraction classified correctly for each label."""
    is_correct = (F.col("category") == F.col("label")).cast("int")
    held_out_df = predictions_df.filter("held_out AND label IS NOT NULL")
    return held_out_df.groupBy("label").agg(
        F.count("*").alias("held_out_lots"), F.avg(is_correct).alias("accuracy")
    )

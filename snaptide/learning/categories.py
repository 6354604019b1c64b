"""Predict a video's category from the words in its title and tags.

The model is naive Bayes. Its counts are kept in a DataFrame and applied with a join, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    ln,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
)

from snaptide.operators.catalog.daily import TITLE_KEY, get_latest_readings
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import materialize

# Additive smoothing: the pseudocount added for every word in every category.
_SMOOTHING = 0.5


def suggest_categories(df: DataFrame, is_new: Column) -> DataFrame:
    """Return actual and predicted categories for titles whose latest reading ``is_new``, training on the rest."""
    text = lower(concat_ws(" ", "title", "tags"))
    videos = materialize(
        get_latest_readings(df, "tags", "category").select(
            monotonically_increasing_id().alias("video_no"),
            *TITLE_KEY,
            "category",
            coalesce(is_new, lit(False)).alias("is_new"),
            array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]++"), 0)).alias(
                "words"
            ),
        )
    )
    train_df = videos.filter(~col("is_new") & col("category").isNotNull())
    new_df = videos.filter("is_new")
    category_counts = train_df.groupBy("category").count()
    majority_category = category_counts.agg(
        F.min(struct(-col("count"), "category")).category
    ).scalar()
    return new_df.join(
        _predict_categories(train_df, new_df), "video_no", "left"
    ).select(
        *TITLE_KEY,
        "category",
        coalesce("likeliest", majority_category).alias("predicted_category"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy over labeled titles, along with the majority-class baseline."""
    category_stats = (
        predictions.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("titles"),
            count_if(col("category") == col("predicted_category")).alias("hits"),
        )
    )
    return category_stats.agg(
        F.sum("titles").alias("titles"),
        (F.sum("hits") / F.sum("titles")).alias("accuracy"),
        (F.max("titles") / F.sum("titles")).alias("commonest_share"),
    )


def _predict_categories(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the highest-scoring category for each new title, among categories that share a word with it."""
    word = explode("words").alias("word")
    word_counts = train_df.select("category", word).groupBy("word", "category").count()
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    category_stats = (
        train_df.groupBy("category")
        .agg(ln(count("*")).alias("log_prior"), F.sum(size("words")).alias("length"))
        .withColumn("log_unseen", -ln(col("length") / _SMOOTHING + vocab_size))
    )

    # Score every word as unseen, then add a correction for each word that occurs in the category's training data.
    score = col("log_prior") + col("size") * col("log_unseen") + col("bonus")
    return (
        new_df.select("video_no", size("words").alias("size"), word)
        .join(word_counts, "word")
        .groupBy("video_no", "size", "category")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).alias("bonus"))
        .transform(join_summary, category_stats, ["category"])
        .groupBy("video_no")
        .agg(F.min(struct(-bround(score, 9), "category")).category.alias("likeliest"))
    )

"""Product category classification from brand, title and measurements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from smeltery.operators.dedup import keep_least
from smeltery.operators.joins import lookup, left_join_lookup
from smeltery.plans.silver.dimensions import PRODUCT_SIZES
from smeltery.plans.silver.layer import open_silver
from smeltery.sizing import repartition_small_scan
from smeltery.sources.scratch import materialize_measured

# Pseudo-count added to each feature, distributed according to the category priors.
SMOOTHING = 5.0
# Bias feature present on every product, so its counts equal the category sizes.
ANY_PRODUCT = "any"


def product_features() -> Column:
    """Build an array of a product's distinct features: brand, title tokens and log-scale measurement buckets."""
    tokens = regexp_extract_all(
        lower(coalesce("title", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    size_buckets = (
        expr(f"'{measure}:' || floor(2 * ln({measure}))")
        for measure in ("weight_grams", *PRODUCT_SIZES)
    )
    base_features = array(
        lit(ANY_PRODUCT), concat(lit("brand:"), "brand_code"), *size_buckets
    )
    return array_union(
        array_compact(base_features),
        transform(tokens, lambda token: concat(lit("word:"), token)),
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a ``predicted_code`` per product using leave-one-out naive Bayes trained on ``known_code``.

    The model consists only of counts per feature and category. Subtracting a product's own label from the
    counts gives an out-of-sample prediction without retraining, so a prediction that disagrees with the
    known code is evidence that the product is mislabeled.
    """
    featurized, metrics = materialize_measured(
        products.select(
            "product_id", "known_code", product_features().alias("features")
        ),
        labels=count("known_code"),
    )
    features = repartition_small_scan(featurized, "product_id").selectExpr(
        "product_id", "known_code", "explode(features) AS feature"
    )
    code = col("known_code").alias("code")
    feature_counts = (
        features.filter("known_code IS NOT NULL")
        .groupBy("feature", code)
        .agg(count("*").alias("seen"))
    )
    category_sizes = (
        featurized.filter("known_code IS NOT NULL")
        .groupBy(code)
        .agg(count("*").alias("size"))
    )

    self_count = expr("int(code <=> known_code)")
    adjusted_count = col("seen") - self_count
    adjusted_size = col("size") - self_count
    prior = adjusted_size / max(metrics["labels"], 1)
    # In this form, a feature unseen in a category contributes 0 to the score, so the counts can stay sparse.
    log_score = when(col("feature") == ANY_PRODUCT, log(prior)).otherwise(
        log1p(adjusted_count / (SMOOTHING * prior))
    )
    scores = (
        left_join_lookup(
            features, lookup(feature_counts, category_sizes, "code"), "feature"
        )
        .filter(adjusted_count > 0)
        .groupBy("product_id", "code")
        .agg(F.sum(-log_score.cast("decimal(12,8)")).alias("doubt"))
    )
    predictions = keep_least(scores, ["product_id"], ["doubt", "code"]).selectExpr(
        "product_id", "code AS predicted_code"
    )
    return featurized.select("product_id", "known_code").join(
        predictions, "product_id", "left"
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known category (null if its code is invalid) and its predicted category."""
    silver = open_silver(spark, data_dir)
    valid_codes = silver.dimension("categories").selectExpr(
        "category_code", "category_code AS known_code"
    )
    products = silver.dimension("products").filter("product_id IS NOT NULL")
    return predict_categories(lookup(products, valid_codes, "category_code"))

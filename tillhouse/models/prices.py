"""Price imputation for products whose price can't be parsed."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import union_all
from tillhouse.operators.master import product_catalogue
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table

_NUM_FOLDS = 5

# Allocate several hash buckets per term to keep collisions rare. Once the feature count reaches its
# cap, collisions become more frequent, but no term is ever dropped.
_WEIGHTS_PER_TERM = 4
_NUM_FEATURES_RANGE = (1 << 14, 1 << 22)

# Estimates are clamped to the range of positive prices that the warehouse can store.
_LOG_PRICE_RANGE = (math.log(0.01), math.log(1e8))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's price from its name tokens, supplier and store.

    The model is a ridge regression of log price on these terms, with no minimum term frequency.
    Predictions are out-of-fold: each of five folds is scored by a model trained on the other four.
    No price leaks into its own estimate, so known prices can be used to measure accuracy. The
    estimate is null only if the other folds contain no known price.
    """
    price = F.col("product_price")
    products = materialize(
        product_catalogue(read_table(spark, data_dir, "master_data")).select(
            "product_id",
            F.when(price > 0, price).alias("known_price"),
            F.when(price > 0, F.log(price)).alias("label"),
            F.pmod(F.xxhash64("product_id"), F.lit(_NUM_FOLDS)).alias("fold"),
            _extract_terms().alias("terms"),
        )
    )
    encoder = HashingTF(
        numFeatures=_choose_num_features(products),
        inputCol="terms",
        outputCol="features",
    )
    products = encoder.transform(products)

    def predict_fold(fold: int) -> DataFrame:
        train_df = products.filter((F.col("fold") != fold) & all_not_null("label"))
        holdout_df = products.filter(F.col("fold") == fold)
        count, mean, stddev = train_df.agg(
            F.count("*"), F.avg("label"), F.stddev("label")
        ).first()
        if not stddev:
            return holdout_df.withColumn("prediction", F.lit(mean).cast("double"))
        # The L2 penalty equals half an observation per weight. Spark divides it by the label stddev.
        reg_param = 0.5 * stddev / count
        estimator = LinearRegression(
            regParam=reg_param, standardization=False, solver="l-bfgs"
        )
        return estimator.fit(train_df).transform(holdout_df)

    predictions = union_all(
        run_concurrently(
            spark, [partial(predict_fold, fold) for fold in range(_NUM_FOLDS)]
        )
    )
    lower, upper = map(F.lit, _LOG_PRICE_RANGE)
    clamped = F.when(
        all_not_null("prediction"), F.least(F.greatest("prediction", lower), upper)
    )
    return predictions.select(
        "product_id", "known_price", F.exp(clamped).alias("estimated_price")
    )


def _extract_terms() -> Column:
    name = F.lower(F.coalesce("product_name", F.lit("")))
    tokens = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0)
    id_terms = [
        F.concat(F.lit(f"{key}="), F.col(key)) for key in ("supplier_id", "store_id")
    ]
    return F.array_union(tokens, F.array_compact(F.array(*id_terms)))


def _choose_num_features(products: DataFrame) -> int:
    vocab_size_df = products.select(F.explode("terms").alias("term")).agg(
        F.approx_count_distinct("term")
    )
    min_features, max_features = _NUM_FEATURES_RANGE
    return min(
        max(
            1 << (_WEIGHTS_PER_TERM * vocab_size_df.first()[0]).bit_length(),
            min_features,
        ),
        max_features,
    )

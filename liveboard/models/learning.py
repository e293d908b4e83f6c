"""Model training and scoring. Training data has a ``terms`` array and a ``label`` column.

``caution`` sets the regularization strength: roughly the number of examples a term needs before
its weight is trusted. Regularization is therefore strong on small training sets and negligible on
large ones.
"""

from __future__ import annotations

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13


def fit_predict_probability(
    train_df: DataFrame, rows: DataFrame, caution: float
) -> DataFrame:
    """Fit a binary classifier and add ``score``, the probability of label 1, to ``rows``.

    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, count):
        return rows.withColumn("score", F.lit((positive_count + 1) / (count + 2)))
    predictions = _fit_and_transform(
        LogisticRegression(regParam=caution / count), train_df, rows
    )
    return predictions.select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def fit_predict_label(
    train_df: DataFrame, rows: DataFrame, caution: float
) -> DataFrame:
    """Fit a multiclass classifier and add the ``likeliest`` label and ``confidence`` to ``rows``.

    Every training label becomes a class, however rare. Both columns are null if the training data
    is empty.
    """
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        default_confidence = F.lit(1.0 if count else None).cast("double")
        return rows.withColumns(
            {
                "likeliest": F.lit(min_label).cast("string"),
                "confidence": default_confidence,
            }
        )
    indexer = StringIndexer(inputCol="label", outputCol="number").fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="likeliest", labels=indexer.labels
    )
    estimator = LogisticRegression(
        labelCol="number", family="multinomial", regParam=caution / count
    )
    predictions = label_decoder.transform(
        _fit_and_transform(estimator, indexer.transform(train_df), rows)
    )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return predictions.select(
        *rows.columns, "likeliest", confidence.alias("confidence")
    )


def fit_predict_amount(
    train_df: DataFrame, rows: DataFrame, caution: float
) -> DataFrame:
    """Fit a regression on a non-negative label and add its ``estimate`` to ``rows``.

    Labels are log-transformed, so the model targets the median and is robust to large outliers.
    The estimate is 0 if the training data is empty.
    """
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return rows.withColumn("estimate", F.lit(float(min_label or 0)))
    estimator = LinearRegression(solver="l-bfgs", regParam=caution / count)
    predictions = _fit_and_transform(
        estimator, train_df.withColumn("label", F.log1p("label")), rows
    )
    estimate = F.least(
        F.greatest(F.expm1("prediction"), F.lit(min_label)), F.lit(max_label)
    )
    return predictions.select(*rows.columns, estimate.alias("estimate"))


def _fit_and_transform(
    estimator: Predictor, train_df: DataFrame, rows: DataFrame
) -> DataFrame:
    """Hash the terms, fit ``estimator`` on ``train_df`` and score ``rows``.

    Features are not standardized, so rare terms are regularized most. The training data is
    rebalanced first because every iteration waits for its slowest task.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True
    )
    estimator.setParams(standardization=False, maxIter=40, tol=1e-4)
    model = estimator.fit(hashing_tf.transform(train_df.hint("rebalance")))
    return model.transform(hashing_tf.transform(rows))

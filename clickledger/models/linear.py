"""Regularised linear models over ``tokens``, an array of strings.

Tokens are hashed into ``num_features`` features, so the models need no vocabulary and handle unseen tokens.
Duplicate examples are aggregated into one weighted row before training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.plans.checkpoints import materialize_with_metrics

NUM_FEATURES = 2**18
# Train until the relative improvement in loss falls below the tolerance, with effectively no iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-5, "maxIter": 2**31 - 1}


def predict_probability(
    examples: DataFrame, df: DataFrame, penalty: float, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Fit a logistic regression to the boolean ``label`` in ``examples`` and add its ``prediction`` to ``df``."""
    training, stats = materialize_with_metrics(
        derive(examples, label="double(label)")
        .groupBy("tokens", "label")
        .agg(*exprs("count(*) AS weight")),
        total="coalesce(sum(weight), 0)",
        positive="coalesce(sum(weight * label), 0)",
    )
    if not 0 < stats["positive"] < stats["total"]:
        return derive(
            df, prediction=f"{(stats['positive'] + 1) / (stats['total'] + 2)!r}D"
        )
    hasher = _make_hashing_tf(num_features)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / stats["total"],
        standardization=False,
        **_CONVERGENCE_PARAMS,
    )
    scored = estimator.fit(hasher.transform(training)).transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("prediction")
    )


def predict_value(
    examples: DataFrame,
    df: DataFrame,
    prior_examples: float,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Fit a ridge regression on ``examples`` and add its ``prediction`` to ``df``, clipped to the ``label`` range.

    Examples are weighted by ``weight``. Each token's coefficient is shrunk as if the token had also appeared in
    ``prior_examples`` examples with no effect. With no examples the prediction is 0.
    """
    training, stats = materialize_with_metrics(
        examples.groupBy("tokens").agg(
            *exprs(
                "sum(weight * label) / sum(weight) AS label", "sum(weight) AS weight"
            )
        ),
        total="sum(weight)",
        low="coalesce(min(label), 0)",
        high="coalesce(max(label), 0)",
        mean="try_divide(sum(weight * label), sum(weight))",
        square="try_divide(sum(weight * label * label), sum(weight))",
    )
    if stats["low"] == stats["high"]:
        return derive(df, prediction=f"{stats['low']!r}D")
    # Spark divides the penalty by the label's standard deviation.
    label_stddev = max(stats["square"] - stats["mean"] ** 2, 0) ** 0.5
    hasher = _make_hashing_tf(num_features)
    estimator = LinearRegression(
        weightCol="weight",
        regParam=prior_examples * label_stddev / stats["total"],
        standardization=False,
        solver="l-bfgs",
        **_CONVERGENCE_PARAMS,
    )
    scored = (
        estimator.fit(hasher.transform(training))
        .transform(hasher.transform(df))
        .drop("features")
    )
    return derive(
        scored,
        prediction=f"least(greatest(prediction, {stats['low']!r}D), {stats['high']!r}D)",
    )


def _make_hashing_tf(num_features: int) -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )

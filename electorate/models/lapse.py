"""Predict which current voters will no longer be eligible in a year."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import SECONDS_PER_DAY, epoch_seconds
from electorate.operators.spells import build_daily_ledger, eligible_periods
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog

_SECONDS_PER_YEAR = 365 * SECONDS_PER_DAY

# Per-voter feature columns. Each is log1p-transformed before it is passed to the model.
FEATURES = (
    "article_edits",
    "recent_edits",
    "edits_30_days",
    "edits_90_days",
    "edits_180_days",
    "other_edits",
    "sittings",
    "days_silent",
)


def yearly_examples(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Build one example per eligible voter and yearly cutoff, ``years_back`` before ``as_of``.

    Features use only edits up to the cutoff. The ``lapsed`` label is true if the account was not
    eligible a year later, and null for ``as_of`` itself.
    """
    as_of_seconds = epoch_seconds(as_of)
    ledger = materialize(build_daily_ledger(log, as_of, policy))
    min_years = (
        f"greatest(floor(({as_of_seconds} - ends) / {_SECONDS_PER_YEAR}) + 1, 0)"
    )
    max_years = f"floor(({as_of_seconds} - starts) / {_SECONDS_PER_YEAR})"
    next_year = F.lag("years_back").over(
        Window.partitionBy("user_id").orderBy("years_back")
    )
    voters = (
        eligible_periods(ledger, policy, tasks=log.hot_keys.tasks)
        .withColumn(
            "years_back",
            F.expr(
                f"explode(IF({min_years} <= {max_years}, sequence({min_years}, {max_years}), NULL))"
            ),
        )
        .withColumn("next_year", next_year)
        .withColumn(
            "lapsed",
            F.expr("IF(years_back > 0, NOT next_year <=> years_back - 1, NULL)"),
        )
    )
    activity_features = (
        ledger.filter(f"at <= {as_of_seconds}")
        .withColumn(
            "age",
            F.expr(
                f"({as_of_seconds} - at) % {_SECONDS_PER_YEAR} DIV {SECONDS_PER_DAY}"
            ),
        )
        .groupBy(
            "user_id",
            F.expr(f"({as_of_seconds} - at) DIV {_SECONDS_PER_YEAR} AS years_back"),
        )
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, article_edits, 0)) AS edits_{days}_days")
                for days in (30, 90, 180)
            ),
            F.expr("sum(edits - article_edits) AS other_edits"),
            F.count("*").alias("sittings"),
            F.min("age").alias("days_silent"),
        )
    )
    return (
        voters.join(activity_features, ["user_id", "years_back"], "left")
        .fillna({**dict.fromkeys(FEATURES, 0), "days_silent": 365})
        .select("user_id", "years_back", "lapsed", *FEATURES)
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a regularised logistic regression to labelled examples.

    One all-zero example per class acts as a prior, keeping the fit defined when the training set
    is empty or has a single class. With no training data, every probability is 0.5.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS lapsed", "0.01D AS weight", *(f"0L AS {name}" for name in FEATURES)
    )
    weighted = examples.selectExpr("lapsed", "1D AS weight", *FEATURES).unionByName(
        prior
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5)
    return estimator.fit(
        _with_features(weighted).withColumn("label", F.expr("double(lapsed)"))
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return ``user_id``, ``lapsed`` and the predicted ``lapse_probability`` for each example."""
    probability = vector_to_array(F.col("probability"))[1].alias("lapse_probability")
    return model.transform(_with_features(examples)).select(
        "user_id", "lapsed", probability
    )


def predict_lapses(
    log: EditLog, as_of: datetime, policy: Policy, output_dir: str, years_back: int = 0
) -> DataFrame:
    """Score the voters at ``years_back`` before ``as_of`` with a model trained on earlier years.

    The model is saved as ``lapse_model`` in ``output_dir`` and reloaded for scoring.
    """
    examples = materialize(yearly_examples(log, as_of, policy))
    path = f"{output_dir}/lapse_model"
    train(examples.filter(F.col("years_back") > years_back)).write().overwrite().save(
        path
    )
    return score(
        LogisticRegressionModel.load(path),
        examples.filter(F.col("years_back") == years_back),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )

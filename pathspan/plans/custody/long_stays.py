"""Predict which stays will exceed two weeks, using features available at booking time."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.text import code_label
from pathspan.plans.custody.bookings import aggregate_bookings
from pathspan.plans.holds.rules import mentions_recognizance
from pathspan.workspace import checkpoint

LONG_STAY_THRESHOLD = timedelta(days=14)


def train_long_stay_model(
    stays: DataFrame, as_of: datetime, cutoff_date: date, model_path: str
) -> None:
    """Fit and save a logistic regression on the bookings that start before ``cutoff_date``.

    Bookings with the same terms and label are aggregated into one weighted example, so the cost of
    an optimizer iteration does not grow with the history. Open bookings that have not yet exceeded
    the threshold have no label and are excluded.
    """
    has_label = F.col("long_stay") | ~F.col("is_open")
    history = _build_labeled_bookings(stays, as_of).filter(
        (F.col("first_day") < cutoff_date) & has_label
    )
    examples = history.select("terms", F.col("long_stay").cast("double").alias("label"))
    # Add one example per class so the fit is defined for a small or single-class training set.
    prior = stays.sparkSession.range(2).select(F.array(), F.col("id").cast("double"))
    training_data = checkpoint(
        _with_features(examples.union(prior).groupBy("terms", "label").count())
    )
    LogisticRegression(regParam=0.02, weightCol="count", tol=1e-5).fit(
        training_data
    ).save(model_path)


def predict_long_stays(
    stays: DataFrame, as_of: datetime, start: date, end: date, model_path: str
) -> DataFrame:
    """Score bookings that start in the date range, returning ``probability`` and the label."""
    bookings = _build_labeled_bookings(stays, as_of).filter(
        F.col("first_day").between(start, end)
    )
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(bookings)
    )
    # Round because further digits depend on the order in which task results are summed in training.
    probability = F.round(vector_to_array("probability")[1], 6)
    return predictions.select(
        "booking_number", "long_stay", probability.alias("probability")
    )


def _build_labeled_bookings(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Return bookings with a ``long_stay`` label and ``terms`` from courts, offenses and notes."""
    bookings = aggregate_bookings(
        stays,
        as_of,
        courts=F.collect_set(code_label("court_code")),
        offenses=F.count_distinct("offense_number"),
        recognizance=F.bool_or(
            mentions_recognizance(F.col("offense_notes"), strict=True)
        ),
    )
    court_types = F.transform(
        "courts", lambda court: F.regexp_replace(court, "[0-9]", "")
    )
    terms = F.concat(
        "courts",
        F.transform(
            F.array_distinct(court_types),
            lambda court_type: F.concat(F.lit("kind:"), court_type),
        ),
        F.array(
            F.concat(
                F.lit("offenses:"), F.ceil(F.log2(F.greatest("offenses", F.lit(1))))
            ),
            F.concat(F.lit("recognizance:"), F.col("recognizance").cast("string")),
        ),
    )
    is_long_stay = F.col("ended_at") > F.col("started_at") + F.lit(LONG_STAY_THRESHOLD)
    return bookings.withColumns(
        {"terms": F.sort_array(terms), "long_stay": is_long_stay}
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=4096
    ).transform(df)

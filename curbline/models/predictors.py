"""Linear models that predict a high-volume trip's duration, fare and tip probability.

Training scans the trips once. Trips with similar features are aggregated into one weighted example, so the
dataset that MLlib caches and iterates over stays bounded as trip volume grows, while every trip still contributes.

Features are SQL expressions, so a fitted model is a single SQL expression too. It is stored as a pipeline with one
``SQLTransformer``, which scores trips in generated code without building a feature vector per row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.plausibility import (
    is_plausible_duration,
    is_plausible_fare,
    is_plausible_distance,
)
from curbline.functions.values import finite_or_null, is_finite
from curbline.operators.frames import drop_null_rows
from curbline.operators.routes import ROUTE, join_zone_attribute
from curbline.sources.workspace import materialize

# The quarter-mile offset keeps the logarithm bounded for distances near zero.
_LOG_MILES = "ln(trip_miles + 0.25)"
_WEEKEND = "int(dayofweek(pickup_datetime) IN (1, 7))"
_MINUTE_OF_DAY = "(hour(pickup_datetime) * 60 + minute(pickup_datetime))"
_DAY = "unix_date(date(pickup_datetime))"
_IS_POOLED = "if(trim(shared_request_flag) IN ('Y', 'y'), 1, 0)"
_OPERATOR = "hvfhs_license_num"
_ZONE_TYPE_COLUMNS = ["pickup_kind", "dropoff_kind"]


@dataclass(frozen=True)
class Predictor:
    """A model definition: how to select eligible trips, how to fit the formula, and which columns to output."""

    name: str
    eligible: Callable[[DataFrame, DataFrame], DataFrame]
    fit_formula: Callable[[DataFrame], str]
    shown: tuple[str, ...]
    prediction: str

    def fit(self, trips: DataFrame) -> PipelineModel:
        """Fit a model on one or more ``eligible`` trips. The model outputs the ``shown`` and ``prediction`` columns."""
        statement = f"SELECT {', '.join(self.shown)}, {self.fit_formula(trips)} AS {self.prediction} FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])


def _prepare_duration_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _with_zone_types(_filter_plausible_trips(trips), zones)


def _fit_duration_formula(trips: DataFrame) -> str:
    """Fit trip duration, assuming speed rises with distance and has separate weekday and weekend daily seasonality."""
    bucket_exprs = [_log_bucket("trip_miles"), _WEEKEND, f"{_MINUTE_OF_DAY} DIV 20"]
    examples = _aggregate_weighted_examples(
        trips, bucket_exprs, ["trip_miles", "trip_time"], _ZONE_TYPE_COLUMNS
    )
    seasonal_terms = [
        f"{day_type} * {term}"
        for day_type in (_WEEKEND, f"(1 - {_WEEKEND})")
        for term in _daily_fourier_terms(4)
    ]
    terms = [_LOG_MILES, f"pow({_LOG_MILES}, 2)", _WEEKEND, *seasonal_terms]
    return _fit_log_linear_formula(examples, "trip_time", terms, _ZONE_TYPE_COLUMNS)


def _prepare_fare_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _filter_plausible_trips(trips).filter(is_plausible_fare())


def _fit_fare_formula(trips: DataFrame) -> str:
    """Fit the fare as a function of miles and minutes, scaled by operator, pooling and a price trend.

    The trend is nearly linear for a decade around the end of the training period and then flattens gradually.
    Outlier dates are clamped to that period during training so they cannot distort the trend.
    """
    bucket_exprs = [
        _log_bucket("trip_miles"),
        _log_bucket("trip_time"),
        f"{_DAY} DIV 30",
    ]
    numeric_cols = ["trip_miles", "trip_time", "base_passenger_fare"]
    examples = _aggregate_weighted_examples(
        trips, bucket_exprs, numeric_cols, [_OPERATOR, "shared_request_flag"]
    )
    day_bounds = F.percentile(F.expr(_DAY), [0.005, 0.995], F.col("weight"))
    first_day, last_day = map(round, examples.agg(day_bounds).first()[0])
    clamped_date = F.expr(
        f"date_from_unix_date(least(greatest({_DAY}, {first_day}), {last_day}))"
    )
    trend = f"10 * asinh(({_DAY} - ({last_day})) / 3650)"
    log_miles = _LOG_MILES
    log_minutes = "ln(trip_time / 60)"
    tariff_terms = [
        log_miles,
        log_minutes,
        f"pow({log_miles}, 2)",
        f"pow({log_minutes}, 2)",
        f"{log_miles} * {log_minutes}",
    ]
    terms = [*tariff_terms, trend, _IS_POOLED, f"{_IS_POOLED} * {log_miles}"]
    return _fit_log_linear_formula(
        examples.withColumn("pickup_datetime", clamped_date),
        "base_passenger_fare",
        terms,
        [_OPERATOR],
    )


def _prepare_tip_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    paid_trips = drop_null_rows(trips, "pickup_datetime").filter(
        is_finite("tips") & (finite_or_null("base_passenger_fare") > 0)
    )
    return _with_zone_types(paid_trips.withColumn("tipped", F.col("tips") > 0), zones)


def _fit_tip_formula(trips: DataFrame) -> str:
    """Fit tip probability from the fare, pooling, time, operator, and pickup and drop-off zone types."""
    time_of_day = "hour(pickup_datetime) DIV 3"
    bucket_exprs = [_log_bucket("base_passenger_fare"), _WEEKEND, time_of_day]
    examples = _aggregate_weighted_examples(
        trips,
        bucket_exprs,
        ["base_passenger_fare"],
        [_OPERATOR, "shared_request_flag", *_ZONE_TYPE_COLUMNS, "tipped"],
    )
    time_terms = [_WEEKEND, *(f"int({time_of_day} = {bucket})" for bucket in range(8))]
    terms = ["ln(base_passenger_fare)", _IS_POOLED, *time_terms]
    classifier = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return f"1 / (1 + exp(-({_fit_linear_formula(classifier, examples, 'tipped', terms, [_OPERATOR, *_ZONE_TYPE_COLUMNS])})))"


def _filter_plausible_trips(trips: DataFrame) -> DataFrame:
    return drop_null_rows(trips, "pickup_datetime").filter(
        is_plausible_distance() & is_plausible_duration()
    )


def _with_zone_types(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zone_attribute(trips, zones, "service_zone", *_ZONE_TYPE_COLUMNS)


def _daily_fourier_terms(order: int) -> list[str]:
    angle = f"{_MINUTE_OF_DAY} * 2 * pi() / 1440"
    return [
        f"{func}({harmonic} * ({angle}))"
        for harmonic in range(1, order + 1)
        for func in ("sin", "cos")
    ]


def _log_bucket(column: str) -> str:
    """Return a SQL expression that assigns positive values to log-scale buckets about 10% wide."""
    return f"floor(ln({column}) * 10)"


def _aggregate_weighted_examples(
    trips: DataFrame,
    bucket_exprs: list[str],
    numeric_cols: list[str],
    key_cols: list[str],
) -> DataFrame:
    """Group trips by ``bucket_exprs`` and ``key_cols`` into training examples, with the row count as ``weight``.

    Each example has the group's earliest pickup time and the geometric means of ``numeric_cols``.
    """
    groups = trips.groupBy(
        *[
            F.expr(formula).alias(f"class_{i}")
            for i, formula in enumerate(bucket_exprs)
        ],
        *key_cols,
    )
    examples = groups.agg(
        F.min("pickup_datetime").alias("pickup_datetime"),
        *[F.exp(F.avg(F.ln(column))).alias(column) for column in numeric_cols],
        F.count("*").alias("weight"),
    )
    return materialize(examples, "examples")


def _fit_log_linear_formula(
    examples: DataFrame, target: str, terms: list[str], categorical_cols: list[str]
) -> str:
    """Fit the log of the target so effects are multiplicative. Clamping only keeps the result finite and positive."""
    regression = LinearRegression(weightCol="weight", regParam=1e-4)
    log_formula = _fit_linear_formula(
        regression, examples, f"ln({target})", terms, categorical_cols
    )
    return f"exp(least(greatest({log_formula}, -700), 700))"


def _fit_linear_formula(
    estimator: Estimator,
    examples: DataFrame,
    label: str,
    terms: list[str],
    categorical_cols: list[str],
) -> str:
    """Fit a coefficient for each term and each categorical value, including null, and return the formula as SQL.

    Unseen categories contribute zero. Categorical values are hashed, so no raw data is interpolated into the SQL.
    """
    term_cols = [f"term_{i}" for i in range(len(terms))]
    index_cols, one_hot_cols = (
        [f"{column}_{suffix}" for column in categorical_cols]
        for suffix in ("number", "flags")
    )
    training_data = examples.selectExpr(
        "weight",
        *[
            f"double({formula}) AS {name}"
            for formula, name in zip([label, *terms], ["label", *term_cols])
        ],
        *[f"string(xxhash64({column})) AS {column}" for column in categorical_cols],
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*term_cols, *one_hot_cols], outputCol="features"),
        estimator,
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(training_data).stages
    coefs = (
        f"double('{coef!r}')"
        for coef in [model.intercept, *model.coefficients.toArray().tolist()]
    )
    fitted_terms = [f"{next(coefs)} * ({term})" for term in ["1", *terms]]
    for column, values in zip(categorical_cols, indexer.labelsArray):
        map_entries = ", ".join(f"{value}L, {next(coefs)}" for value in values)
        fitted_terms.append(
            f"coalesce(try_element_at(map({map_entries}), xxhash64({column})), 0)"
        )
    return " + ".join(fitted_terms)


DURATION = Predictor(
    "duration",
    _prepare_duration_trips,
    _fit_duration_formula,
    ("pickup_datetime", *ROUTE, "trip_miles", "trip_time"),
    "predicted_seconds",
)
FARE = Predictor(
    "fare",
    _prepare_fare_trips,
    _fit_fare_formula,
    (
        _OPERATOR,
        "pickup_datetime",
        "trip_miles",
        "trip_time",
        "shared_request_flag",
        "base_passenger_fare",
    ),
    "predicted_fare",
)
TIP_PREDICTOR = Predictor(
    "tip",
    _prepare_tip_trips,
    _fit_tip_formula,
    (
        _OPERATOR,
        "pickup_datetime",
        *ROUTE,
        "base_passenger_fare",
        "shared_request_flag",
        "tipped",
    ),
    "tip_probability",
)
PREDICTORS = {
    predictor.name: predictor for predictor in (DURATION, FARE, TIP_PREDICTOR)
}

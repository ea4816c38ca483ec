"""Demand models: cancellation prediction, forecasting, destination clustering and recommendations.

Each model aggregates the history on the executors and trains on the aggregates, so training cost
does not grow with the number of bookings.
"""

import json
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_max,
    arrow_udf,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    zip_with,
)

from travel_mart.functions import times
from travel_mart.functions.statuses import (
    CANCELLED,
    has_latest_status,
    first_confirmation_time,
)
from travel_mart.operators.clustering import k_means
from travel_mart.operators.skew import broadcast_if_tiny, join_lookup, join_unique
from travel_mart.plans.reports import COUNTRY
from travel_mart.plans.trips import (
    HOME_MARKET,
    Market,
    probe_hot_keys,
    aggregate_per_booking,
    trips,
)
from travel_mart.scratch import materialize, materialize_and_count
from travel_mart.warehouse import BOOKING_KEY, WarehouseLike, Warehouse

# Lead times are normalized by this value so that training converges in fewer iterations.
USUAL_LEAD_DAYS = 30
PASSENGER_FEATURES = ["category", "passenger_type"]
# Number of hash buckets for the passenger features, with one coefficient per bucket.
TRAIT_WEIGHTS = 256
# The square root of a Poisson count has a standard deviation of about 0.5, used as the minimum
# residual scale per country. Months whose scaled residual exceeds Huber's constant are downweighted.
ROOT_SCATTER, HUBER_SCATTERS = 0.5, 1.345
# Prior weight, in passengers, for smoothing a country's co-visit rates towards the global rates.
AVERAGE_VISITORS = 50


def predict_cancellation(
    spark: SparkSession,
    location: WarehouseLike,
    first_day: date | str = "2024-07-01",
    last_day: date | str = "2024-12-31",
) -> DataFrame:
    """Predict cancellation probability for ever-confirmed bookings departing in the date range.

    Trains a logistic regression on earlier departures, using only features known at the first
    confirmation: lead time and passenger attributes. ``cancelled`` is returned for evaluation.
    """
    warehouse = Warehouse.at(spark, location)
    departure_day = times.truncate_to_day(col("departure_ts"))
    flights = warehouse.read("flights").filter(departure_day <= str(last_day))
    history = warehouse.read("flight_bookings")
    hot_keys = probe_hot_keys(history)
    outcomes = aggregate_per_booking(
        history,
        flights.select("flight_id", "departure_ts"),
        hot_keys,
        confirmed_ts=first_confirmation_time(),
        cancelled=has_latest_status(CANCELLED),
    ).filter(col("confirmed_ts").isNotNull())
    lead_days = times.elapsed(col("confirmed_ts"), col("departure_ts"), times.DAY)
    passenger_features = warehouse.read("passengers").select("uci", *PASSENGER_FEATURES)
    bookings = materialize(
        join_lookup(
            outcomes, passenger_features, "uci", "left", sized_by=hot_keys
        ).select(
            *BOOKING_KEY,
            lead_days.alias("lead_days"),
            "cancelled",
            *PASSENGER_FEATURES,
            (departure_day < str(first_day)).alias("is_past"),
        )
    )

    probability = _fit_cancellation_model(bookings.filter("is_past")).alias(
        "probability"
    )
    return bookings.filter(~col("is_past")).select(
        *BOOKING_KEY, "lead_days", "cancelled", probability
    )


def forecast_country_demand(
    spark: SparkSession,
    location: WarehouseLike,
    first_month: date | str = "2024-10-01",
    months: int = 3,
    history_months: int = 21,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Forecast monthly passengers per country from prior months, alongside the actual counts.

    Fits an intercept and one annual harmonic to the square roots of each country's full counts.
    Huber regression keeps a few outlier flights from distorting the seasonal component.
    """
    if months < 1 or history_months < 12:
        raise ValueError(
            "forecast at least one month from a history of at least twelve"
        )
    forecast_start = trunc(lit(str(first_month)).cast("date"), "month")
    month_offset = times.month_index(col("departure_ts")) - times.month_index(
        forecast_start
    )
    market_trips = _trips_with_flight_features(
        Warehouse.at(spark, location), market, month_offset.alias("month")
    )

    def count_by_month(offsets: range) -> Column:
        return array(*[expr(f"count_if(month = {offset})") for offset in offsets])

    country_counts = market_trips.groupBy(COUNTRY).agg(
        count_by_month(range(-history_months, 0)).alias("past"),
        count_by_month(range(months)).alias("actual"),
    )
    sqrt_forecasts = _fit_robust_seasonal_model(col("past"), history_months, months)
    return (
        country_counts.filter(array_max("past") > 0)
        .withColumn("roots", sqrt_forecasts)
        .select("*", posexplode("roots").alias("offset", "root"))
        .select(
            COUNTRY,
            add_months(forecast_start, "offset").alias("departure_month"),
            col("actual")[col("offset")].alias("actual_passengers"),
            F.pow(greatest("root", lit(0.0)), 2).alias("forecast_passengers"),
        )
    )


def cluster_destinations(
    spark: SparkSession,
    location: WarehouseLike,
    clusters: int = 4,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Cluster countries by their distribution of trips over seasons and days of the week.

    ``profile`` holds the shares of Spring, Summer, Autumn and Winter, then of Sunday to Saturday.
    """
    departure = col("departure_ts")
    market_trips = _trips_with_flight_features(
        Warehouse.at(spark, location),
        market,
        times.season(departure).alias("season"),
        times.day_of_week(departure).alias("day_of_week"),
    )
    conditions = [
        col("season") == name for name in (*times.SEASON_MONTHS, times.WINTER)
    ]
    conditions += [col("day_of_week") == day for day in range(1, 8)]
    profiles = market_trips.groupBy(COUNTRY).agg(
        count("*").alias("trips"),
        array(*[count_if(condition) / count("*") for condition in conditions]).alias(
            "profile"
        ),
    )
    return k_means(materialize(profiles), "profile", clusters)


def recommend_destinations(
    spark: SparkSession,
    location: WarehouseLike,
    before: date | str = "2024-07-01",
    choices: int = 3,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Recommend the top unvisited countries for each passenger, ranked by score.

    Countries are scored by co-occurrence with the passenger's visited countries, using trips that
    depart before the cutoff date. Each distinct set of visited countries is scored once.
    All set and vector sizes are bounded by the number of countries.
    """
    is_past = (col("departure_ts") < times.timestamp_literal(before)).alias("is_past")
    past_trips = _trips_with_flight_features(
        Warehouse.at(spark, location), market, is_past
    ).filter("is_past")
    visited, passenger_count = materialize_and_count(
        past_trips.groupBy("uci").agg(sort_array(collect_set(COUNTRY)).alias("visited"))
    )
    if not passenger_count:
        return past_trips.select("uci", lit(1).alias("choice_rank"), COUNTRY)

    encoder = CountVectorizer(inputCol="visited", outputCol="vector", binary=True).fit(
        visited
    )
    visit_vectors = encoder.transform(visited.groupBy("visited").count()).withColumn(
        "weight", col("count").cast("double")
    )
    visit_counts = vector_to_array(Summarizer.sum(col("vector"), col("weight")))
    by_country = visit_vectors.withColumn(COUNTRY, explode("visited"))
    cooccurrences = by_country.groupBy(COUNTRY).agg(
        visit_counts.alias("visits"), F.sum("weight").alias("size")
    )
    smoothed_rates = zip_with(
        "visits",
        "overall",
        lambda covisit_count, global_count: (
            covisit_count + AVERAGE_VISITORS * global_count / passenger_count
        )
        / (col("size") + AVERAGE_VISITORS),
    )
    covisit_rates = cooccurrences.withColumn(
        "overall", visit_vectors.agg(visit_counts).scalar()
    ).select(COUNTRY, array_to_vector(smoothed_rates).alias("chances"))

    scores = vector_to_array(Summarizer.sum(col("chances"))).alias("scores")
    scored = (
        by_country.join(broadcast_if_tiny(materialize(covisit_rates)), COUNTRY)
        .groupBy("visited")
        .agg(scores)
    )
    ranking = sort_array(
        zip_with(
            "scores",
            lit(encoder.vocabulary),
            lambda score, country: struct(
                (-score).alias("rank"), country.alias(COUNTRY)
            ),
        )
    )
    top_countries = F.slice(
        array_except(ranking[COUNTRY], "visited"), 1, choices
    ).alias("best")
    recommendations = join_unique(
        visited, materialize(scored.select("visited", top_countries)), "visited"
    )
    ranked = recommendations.select(
        "uci", posexplode("best").alias("position", COUNTRY)
    )
    return ranked.select("uci", (col("position") + 1).alias("choice_rank"), COUNTRY)


def _fit_cancellation_model(past_bookings: DataFrame) -> Column:
    """Fit a logistic regression on grouped booking counts and return it as a column expression."""
    rounded_lead_days = F.round("lead_days").alias("lead_days")
    grouped_bookings, group_count = materialize_and_count(
        past_bookings.groupBy(
            rounded_lead_days, *PASSENGER_FEATURES, "cancelled"
        ).count()
    )
    if not group_count:
        return lit(0.5)

    log_lead = log((1 + greatest("lead_days", lit(0.0))) / USUAL_LEAD_DAYS)
    buckets = [
        pmod(F.hash(lit(name), name), lit(TRAIT_WEIGHTS)) for name in PASSENGER_FEATURES
    ]
    hashed_features = transform(
        sequence(lit(0), lit(TRAIT_WEIGHTS - 1)),
        lambda index: sum((bucket == index).cast("double") for bucket in buckets),
    )
    training = grouped_bookings.select(
        array_to_vector(
            concat(array(log_lead, log_lead * log_lead), hashed_features)
        ).alias("features"),
        col("cancelled").cast("double").alias("label"),
        "count",
    )
    # Without standardization, regularization shrinks the coefficients of rare values the most.
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, tol=1e-4
    )
    model = estimator.fit(training)
    linear_coef, quadratic_coef, *bucket_coefs = model.coefficients.toArray().tolist()
    coef_array = from_json(lit(json.dumps(bucket_coefs)), "array<double>")
    log_odds = (
        model.intercept
        + (linear_coef + quadratic_coef * log_lead) * log_lead
        + sum(coef_array[b] for b in buckets)
    )
    return 1 / (1 + exp(-log_odds))


def _fit_robust_seasonal_model(
    past_counts: Column, history_months: int, months: int
) -> Column:
    """Forecast square-root counts with iteratively reweighted ridge regression on an annual harmonic."""
    angles = np.arange(-history_months, months) * 2 * np.pi / 12
    design_matrix = np.column_stack(
        [np.ones_like(angles), np.cos(angles), np.sin(angles)]
    )
    x_train = design_matrix[:history_months]
    x_forecast = design_matrix[history_months:]
    ridge_penalty = np.diag([0, 1, 1])

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_predict(counts: pa.Array) -> pa.Array:
        sqrt_counts = np.sqrt(counts.flatten().to_numpy().reshape(-1, history_months))
        residuals = np.abs(sqrt_counts - np.median(sqrt_counts, axis=1, keepdims=True))
        # The median absolute deviation of a normal distribution is 0.6745 standard deviations.
        scale = np.maximum(
            np.median(residuals, axis=1, keepdims=True) / 0.6745, ROOT_SCATTER
        )
        while True:
            weighted_xt = (
                x_train.T / np.maximum(residuals / (HUBER_SCATTERS * scale), 1)[:, None]
            )
            coefs = np.linalg.solve(
                weighted_xt @ x_train + ridge_penalty,
                weighted_xt @ sqrt_counts[..., None],
            )
            prev_residuals = residuals
            residuals = np.abs(sqrt_counts - (x_train @ coefs)[..., 0])
            if np.allclose(residuals, prev_residuals, rtol=0, atol=1e-9):
                return pa.array(
                    (x_forecast @ coefs)[..., 0].tolist(), pa.list_(pa.float64())
                )

    return arrow_udf(fit_predict, "array<double>")(past_counts)


def _trips_with_flight_features(
    warehouse: Warehouse, market: Market, *features: Column
) -> DataFrame:
    """Return the market's trips with flight features, excluding null countries and departure times."""
    flights = market.select(warehouse.read("flights")).dropna(
        subset=[COUNTRY, "departure_ts"]
    )
    return trips(
        warehouse.read("flight_bookings"),
        flights.select("flight_id", COUNTRY, *features),
    )

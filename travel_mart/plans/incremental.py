"""Incremental refresh of passenger counts per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from travel_mart import schemas
from travel_mart.functions.times import month_index
from travel_mart.operators.skew import join_lookup, prefilter_by_keys
from travel_mart.operators.tally import IncrementalAggregate
from travel_mart.plans.loads import load_flights, pending_batches
from travel_mart.plans.reports import COUNTRY
from travel_mart.plans.trips import HOME_MARKET, Market
from travel_mart.session import run_concurrently
from travel_mart.warehouse import WarehouseLike, Warehouse


def refresh_report_from_batch(
    spark: SparkSession, location: WarehouseLike, market: Market = HOME_MARKET
) -> DataFrame:
    """Refresh confirmed passenger counts per country and return the counts before and after.

    The first call scans the full history once. Later calls update the stored latest statuses and
    per-flight counts from staged bookings and from rows appended to the history by loads and
    streams. Country totals are rolled up from those counts, so they reflect late-arriving flights
    and changes to a flight's country. Replacing or restoring the history triggers a full
    recompute.
    """
    warehouse = Warehouse.at(spark, location).for_parameters([market], [HOME_MARKET])
    aggregate = IncrementalAggregate(
        latest=warehouse.table("latest_statuses"),
        totals=warehouse.table("confirmed_per_flight"),
        groups=["flight_id"],
        measures={"passengers": lit(1)},
    )
    country_totals = warehouse.table("confirmed_per_country")
    history = warehouse.table("flight_bookings")
    processed_version = aggregate.totals.marks.get("history_version")
    if (
        processed_version is None
        or not aggregate.totals.exists
        or not history.only_grew(processed_version)
    ):
        aggregate.reset()
        # Staged batches not yet merged into the history must be reprocessed as well.
        metadata = {"history_version": history.number, "staged_bookings": None}
        aggregate.apply(_with_flight_month(warehouse, history.read()), metadata)
    elif processed_version < history.number:
        appended_rows = _with_flight_month(
            warehouse, history.read_appended(processed_version)
        )
        aggregate.apply(appended_rows, {"history_version": history.number})
    if not country_totals.exists:
        country_totals.replace(
            _sum_passengers_by_country(aggregate, warehouse.read("flights"), market)
        )
    before = country_totals.read().withColumnRenamed("passengers", "passengers_before")

    def apply_pending_batches() -> None:
        applied_metadata = aggregate.totals.marks, history.marks
        for batch, metadata in pending_batches(
            warehouse, "staged_bookings", *applied_metadata
        ):
            aggregate.apply(_with_flight_month(warehouse, batch), metadata)

    flights, _ = run_concurrently(
        spark, lambda: load_flights(spark, warehouse), apply_pending_batches
    )
    country_totals.replace(_sum_passengers_by_country(aggregate, flights, market))
    after = country_totals.read().withColumnRenamed("passengers", "passengers_after")

    count_columns = ("passengers_before", "passengers_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(COUNTRY)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
    )


def _with_flight_month(warehouse: Warehouse, statuses: DataFrame) -> DataFrame:
    """Return statuses with a non-null ``uci``, adding the ``flight_month`` partition column.

    Bookings may arrive before their flight, so the month comes from the latest booking event in
    the first batch that references the flight. It is persisted and never reassigned.
    """
    statuses_with_uci = statuses.filter(col("uci").isNotNull()).select(
        *schemas.BOOKING.names
    )
    months = warehouse.table("flight_months")
    month = coalesce(month_index(F.max("event_ts")), lit(0)).alias("flight_month")
    new_rows = statuses_with_uci.groupBy("flight_id").agg(month)
    if months.exists:
        new_rows = new_rows.join(
            prefilter_by_keys(months.read(), statuses_with_uci, ["flight_id"]),
            "flight_id",
            "left_anti",
        )
    months.append(new_rows)
    months.tidy()
    month_lookup = prefilter_by_keys(months.read(), statuses_with_uci, ["flight_id"])
    return join_lookup(
        statuses_with_uci,
        month_lookup,
        "flight_id",
        "inner",
        sized_by=statuses_with_uci,
    )


def _sum_passengers_by_country(
    aggregate: IncrementalAggregate, flights: DataFrame, market: Market
) -> DataFrame:
    flight_totals = aggregate.totals.read().join(market.select(flights), "flight_id")
    return flight_totals.groupBy(COUNTRY).agg(F.sum("passengers").alias("passengers"))

"""Incremental maintenance of the totals used by the season and demography reports.

The totals are stored with the versions of their three source tables. An incremental refresh
subtracts the affected bookings' contribution at those versions and adds their current contribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from travel_mart.operators.merge import find_new_rows
from travel_mart.operators.skew import join_lookup, prefilter_by_keys
from travel_mart.plans.reports import CALENDAR_GROUPS, flights_with_calendar
from travel_mart.plans.runs import MERGED_TABLES
from travel_mart.plans.trips import (
    PASSENGER_DETAILS,
    Market,
    demography_sums,
    probe_hot_keys,
    trips,
    with_passengers,
)
from travel_mart.scratch import materialize
from travel_mart.sources.table import Table
from travel_mart.warehouse import Warehouse


def refresh_totals(warehouse: Warehouse, market: Market) -> DataFrame:
    """Refresh the totals per country, weekday and season to reflect all committed rows.

    The totals are fully recomputed on the first run, and after a table is replaced or restored.
    """
    totals_table = warehouse.table("report_totals")
    source_tables = list(map(warehouse.table, MERGED_TABLES))
    processed_versions = totals_table.marks.get("versions")
    current_versions = [table.number for table in source_tables]
    if processed_versions != current_versions:
        if processed_versions and all(
            map(Table.only_grew, source_tables, processed_versions)
        ):
            totals = _apply_deltas(
                totals_table.read(), source_tables, processed_versions, market
            )
        else:
            totals = _aggregate_signed_totals(
                *[table.read() for table in source_tables], market
            )
        totals_table.replace(totals, {"versions": current_versions})
    return totals_table.read()


def _aggregate_signed_totals(
    flights: DataFrame,
    passengers: DataFrame,
    statuses: DataFrame,
    market: Market,
    sign: int = 1,
) -> DataFrame:
    trip_rows = trips(statuses, flights_with_calendar(flights, market))
    passenger_trips = with_passengers(
        trip_rows, passengers, CALENDAR_GROUPS, sized_by=statuses
    )
    signed_trips = passenger_trips.withColumn("trips", sign * col("trips"))
    return signed_trips.groupBy(*CALENDAR_GROUPS).agg(*demography_sums())


def _apply_deltas(
    totals: DataFrame,
    source_tables: list[Table],
    processed_versions: list[int],
    market: Market,
) -> DataFrame:
    flights, passengers, _ = (table.read() for table in source_tables)
    old_flights, old_passengers, old_statuses = map(
        Table.read, source_tables, processed_versions
    )
    new_flights, new_passengers, new_statuses = map(
        Table.read_appended, source_tables, processed_versions
    )

    affected_flight_ids = new_flights.select("flight_id").union(
        new_statuses.select("flight_id")
    )
    new_details = new_passengers.select(*PASSENGER_DETAILS)
    changed_passengers = find_new_rows(
        new_details, prefilter_by_keys(old_passengers, new_details, ["uci"])
    )
    statuses_before = _filter_statuses(
        old_statuses, affected_flight_ids, changed_passengers.select("uci")
    )
    statuses_after = statuses_before.unionByName(new_statuses)

    def compute_delta(
        flights: DataFrame, passengers: DataFrame, statuses: DataFrame, sign: int
    ) -> DataFrame:
        lookups = prefilter_by_keys(
            flights, statuses, ["flight_id"]
        ), prefilter_by_keys(passengers, statuses, ["uci"])
        return _aggregate_signed_totals(*lookups, statuses, market, sign)

    totals_with_deltas = totals.union(
        compute_delta(old_flights, old_passengers, statuses_before, -1)
    ).union(compute_delta(flights, passengers, statuses_after, 1))
    sums = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in CALENDAR_GROUPS
    ]
    return (
        totals_with_deltas.groupBy(*CALENDAR_GROUPS)
        .agg(*sums)
        .filter(col("number_of_passengers") > 0)
    )


def _filter_statuses(
    history: DataFrame, flight_ids: DataFrame, ucis: DataFrame
) -> DataFrame:
    """Return the history rows that match any of the given flights or passengers, in a single scan."""
    flagged_history = history
    hot_keys = probe_hot_keys(history)
    for join_key, key_values in {"flight_id": flight_ids, "uci": ucis}.items():
        key_lookup = materialize(
            key_values.distinct().withColumn(f"has_{join_key}", lit(True))
        )
        flagged_history = join_lookup(
            flagged_history, key_lookup, join_key, "left", sized_by=hot_keys
        )
    return materialize(
        flagged_history.filter("has_flight_id OR has_uci").select(*history.columns)
    )

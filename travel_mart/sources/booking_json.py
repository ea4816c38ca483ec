"""Extract booking records from JSON lines or from the decoded live feed.

Both sources produce the same columns: ``event_ts`` and the ``passengers`` and ``products`` arrays.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from travel_mart import schemas
from travel_mart.functions.times import event_time

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
RECORD_COLUMNS = ("event_ts", "passengers", "products")

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Envelope key and end marker for a wrapped line. Random, so that no producer can predict it.
SENTINEL = f"seal{uuid.uuid4().hex}"


def parse_lines(
    lines_df: DataFrame, extra_passenger_fields: Iterable[str] = ()
) -> DataFrame:
    """Parse ``body`` into the record columns and a ``verdict``, without failing on invalid lines.

    A line is accepted if it is a single JSON object whose values match the record schema. Only the
    remaining lines are parsed a second time, to distinguish malformed JSON from type mismatches.
    ``body`` is retained only for those lines.
    """
    record_schema = schemas.struct(
        timestamp=schemas.STRING, event=schemas.booking_payload(extra_passenger_fields)
    )
    # The explode generator stops the optimizer from inlining the parse into every downstream filter.
    parsed_df = lines_df.withColumn(
        "parsed", explode(array(_parse_with_sentinel(record_schema)))
    )
    is_valid = _is_single_object(col("parsed"))
    parse_status = (
        when(is_valid, ACCEPTED)
        .when(trim("body") == "", BLANK)
        .when(
            _is_single_object(
                _parse_with_sentinel(schemas.struct(timestamp=schemas.STRING))
            ),
            WRONG_TYPE,
        )
        .otherwise(MALFORMED)
    )
    record = when(is_valid, get(col("parsed")[SENTINEL], 0))
    return parsed_df.select(
        *[name for name in lines_df.columns if name != "body"],
        parse_status.alias("verdict"),
        when(~is_valid, col("body")).alias("body"),
        *_record_columns(record["timestamp"], record["event"]),
    )


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def is_rejected() -> Column:
    return col("verdict").isin(MALFORMED, WRONG_TYPE)


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records parsed from valid lines, with their source metadata columns."""
    return parsed_df.filter(is_accepted()).drop("verdict", "body")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their ``reason``. Blank lines are skipped, not rejected."""
    return (
        parsed_df.filter(is_rejected())
        .drop(*RECORD_COLUMNS)
        .withColumnRenamed("verdict", "reason")
    )


def extract_feed_records(messages_df: DataFrame) -> DataFrame:
    """Extract booking records from feed messages, keeping ``event_id`` and ``received_at``."""
    return messages_df.select(
        "event_id", "received_at", *_record_columns(col("event_time"), col("payload"))
    )


def _record_columns(raw_timestamp: Column, payload: Column) -> list[Column]:
    travel_record = payload["DataElement"]["travelrecord"]
    return [
        event_time(raw_timestamp).alias("event_ts"),
        travel_record["passengersList"].alias("passengers"),
        travel_record["productsList"].alias("products"),
    ]


def _parse_with_sentinel(record_schema: StructType) -> Column:
    """Parse the line as the first element of an array, since ``from_json`` ignores trailing content.

    The sentinel ends up as the second element only if the line is exactly one JSON value.
    """
    envelope_schema = schemas.struct(
        **{SENTINEL: ArrayType(record_schema)}, unreadable=schemas.STRING
    )
    prefix = f'{{"{SENTINEL}":['
    suffix = f',{{"timestamp":"{SENTINEL}"}}]}}'
    return from_json(
        concat(lit(prefix), "body", lit(suffix)), envelope_schema, STRICT_JSON_OPTIONS
    )


def _is_single_object(envelope: Column) -> Column:
    elements = envelope[SENTINEL]
    has_sentinel = (array_size(elements) == 2) & (
        get(elements, 1)["timestamp"] == SENTINEL
    )
    is_parsed = envelope["unreadable"].isNull() & get(elements, 0).isNotNull()
    return coalesce(is_parsed & has_sentinel, lit(False))

"""Source table schemas, plus the column names and placeholders used in silver and downstream."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

# Columns of the fare system export, in file order: (source name, data type, silver name).
TRIP_COLUMNS = (
    ("transID", TEXT, "transaction_id"),
    ("payCardID", LONG, "card_id"),
    ("payCardBank", TEXT, "card_bank_name"),
    ("payCardName", TEXT, "card_holder_name"),
    ("payCardSex", TEXT, "customer_gender"),
    ("payCardBirthdate", INT, "customer_birthdate"),
    ("corridorID", TEXT, "corridor_id"),
    ("corridorName", TEXT, "corridor_name"),
    ("direction", INT, "direction"),
    ("tapInStops", TEXT, "tap_in_id"),
    ("tapInStopsName", TEXT, "tap_in_name"),
    ("tapInStopsLat", DOUBLE, "tap_in_latitude"),
    ("tapInStopsLon", DOUBLE, "tap_in_longitude"),
    ("stopStartSeq", INT, "tap_in_sequence"),
    ("tapInTime", TIME, "tap_in_timestamp"),
    ("tapOutStops", TEXT, "tap_out_id"),
    ("tapOutStopsName", TEXT, "tap_out_name"),
    ("tapOutStopsLat", DOUBLE, "tap_out_latitude"),
    ("tapOutStopsLon", DOUBLE, "tap_out_longitude"),
    ("stopEndSeq", INT, "tap_out_sequence"),
    ("tapOutTime", TIME, "tap_out_timestamp"),
    ("payAmount", DOUBLE, "payment_amount"),
)
STAGED_NAMES = {raw: staged for raw, _, staged in TRIP_COLUMNS}

# Placeholders for unresolved ids and names. Reports filter on these exact strings.
UNKNOWN_ID = "-1"
UNKNOWN_CORRIDOR = "Unknown Route"
UNKNOWN_TAP_IN = "Unknown Tap In Name"
UNKNOWN_TAP_OUT = "Unknown Tap out Name"
UNKNOWN_STATION = "Unknown/Glitch Station"

# Accepted gender values for a registered card.
GENDERS = ("M", "F")

# Silver column prefixes for the start and end of a trip.
TAP_ROLES = ("tap_in", "tap_out")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS_SCHEMA = struct_of(**{raw: data_type for raw, data_type, _ in TRIP_COLUMNS})
FEED_SCHEMA = StructType(
    struct_of(feed_id=LONG, received_at=TIME).fields + TRIPS_SCHEMA.fields
)

SOURCE_SCHEMAS = {
    "trips_raw": TRIPS_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "landing_lines": struct_of(line_id=LONG, file_name=TEXT, line_no=LONG, line=TEXT),
    "card_register": struct_of(
        record_id=LONG,
        payCardID=LONG,
        payCardBank=TEXT,
        payCardName=TEXT,
        payCardSex=TEXT,
        payCardBirthdate=INT,
        updated_at=TIME,
    ),
    "stop_register": struct_of(
        stop_id=TEXT, stop_name=TEXT, stop_lat=DOUBLE, stop_lon=DOUBLE
    ),
    "route_stops": struct_of(
        corridor_id=TEXT, direction=INT, stop_seq=INT, stop_id=TEXT
    ),
}

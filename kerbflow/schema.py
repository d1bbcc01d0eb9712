"""Trip data model: source feed schemas and their mappings to the unified schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEFAULT_YEAR = 2025
UNIFIED_VIEW = "unified_trips"
FACT_TABLE = "trips_analytics"
ZONE_TABLE = "zones"
ZONE_FILE = "taxi_zone_lookup.csv"

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
# Trip timestamps are local wall-clock times and are never converted between time zones.
TIME = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *struct_of(**columns)])


UNIFIED_SCHEMA = struct_of(
    trip_type=TEXT,
    vendor_id=LONG,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    pu_location_id=LONG,
    do_location_id=LONG,
    rate_code_id=LONG,
    store_and_fwd_flag=TEXT,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
    ehail_fee=DOUBLE,
    sr_flag=LONG,
    dispatching_base_num=TEXT,
    affiliated_base_number=TEXT,
)

FACT_SCHEMA = extend_schema(
    UNIFIED_SCHEMA,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    pickup_service_zone=TEXT,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    dropoff_service_zone=TEXT,
    pickup_date=DATE,
    pickup_year=LONG,
    pickup_month=LONG,
    pickup_dayofweek=LONG,
    pickup_dayname=TEXT,
    pickup_hour=LONG,
    day_type=TEXT,
    trip_duration_min=DOUBLE,
    tip_rate=DOUBLE,
)

ZONE_SCHEMA = struct_of(LocationID=LONG, Borough=TEXT, Zone=TEXT, service_zone=TEXT)
REPLY_LOG_SCHEMA = struct_of(request_id=LONG, asked_at=TIME, question=TEXT, reply=TEXT)

# Location ID columns for pickup and dropoff.
SIDES = {"pickup": "pu_location_id", "dropoff": "do_location_id"}
ROUTE = tuple(SIDES.values())

# payment_type codes used by the metered feeds.
PAYMENT_CODES = {"card": 1, "cash": 2, "no_charge": 3, "dispute": 4}

# Source columns whose unified name is not simply their lowercase form.
_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "PUlocationID": "pu_location_id",
    "DOlocationID": "do_location_id",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """The ``trip_type`` tag and source schema of one service's monthly files."""

    name: str
    schema: StructType
    ignored: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.name}_trips"

    @property
    def sources(self) -> dict[str, str]:
        """Map each unified column that this feed populates to its source column."""
        return {
            _RENAMES.get(name, name.lower()): name
            for name in self.schema.names
            if name not in self.ignored
        }


YELLOW = Feed(
    "yellow",
    struct_of(
        VendorID=LONG,
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        passenger_count=LONG,
        trip_distance=DOUBLE,
        RatecodeID=LONG,
        store_and_fwd_flag=TEXT,
        PULocationID=LONG,
        DOLocationID=LONG,
        payment_type=LONG,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        congestion_surcharge=DOUBLE,
        Airport_fee=DOUBLE,
        cbd_congestion_fee=DOUBLE,
    ),
)

GREEN = Feed(
    "green",
    struct_of(
        VendorID=LONG,
        lpep_pickup_datetime=TIME,
        lpep_dropoff_datetime=TIME,
        store_and_fwd_flag=TEXT,
        RatecodeID=LONG,
        PULocationID=LONG,
        DOLocationID=LONG,
        passenger_count=LONG,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        ehail_fee=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=LONG,
        trip_type=LONG,
        congestion_surcharge=DOUBLE,
        cbd_congestion_fee=DOUBLE,
    ),
    # The source trip_type column (street hail or dispatch) would collide with the feed tag.
    ignored=("trip_type",),
)

FHV = Feed(
    "fhv",
    struct_of(
        dispatching_base_num=TEXT,
        pickup_datetime=TIME,
        dropOff_datetime=TIME,
        PUlocationID=LONG,
        DOlocationID=LONG,
        SR_Flag=LONG,
        Affiliated_base_number=TEXT,
    ),
)

METERED = (YELLOW, GREEN)
FEEDS = (*METERED, FHV)

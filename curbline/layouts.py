"""Schema definitions for the published tables."""

from dataclasses import dataclass

from curbline.services import FOR_HIRE, GREEN, HIGH_VOLUME, YELLOW

PLACE_SCHEMA = "source_year int, source_file string"
PLACE_COLUMNS = ("service", "source_year", "source_file")


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat ``name type, name type`` DDL schema into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


@dataclass(frozen=True)
class TripLayout:
    """One schema version of a service's files, and the flat table that stores its rows."""

    table: str
    service: str
    data_schema: str

    @property
    def columns(self) -> list[str]:
        return list(column_types(self.data_schema))

    @property
    def schema(self) -> str:
        """The data schema, followed by the two columns that identify a row's source file in the lake."""
        return f"{self.data_schema}, {PLACE_SCHEMA}"


# Column names and types of the published files, in their stored order.
HV_TRIPS = TripLayout(
    "hv_trips",
    HIGH_VOLUME.name,
    """hvfhs_license_num string, dispatching_base_num string, originating_base_num string,
    request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz,
    dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, trip_miles double,
    trip_time bigint, base_passenger_fare double, tolls double, bcf double, sales_tax double,
    congestion_surcharge double, airport_fee double, tips double, driver_pay double,
    shared_request_flag string, shared_match_flag string, access_a_ride_flag string,
    wav_request_flag string, wav_match_flag string""",
)
YELLOW_TRIPS_2009 = TripLayout(
    "yellow_trips_2009",
    YELLOW.name,
    """vendor_name string, trip_pickup_datetime string, trip_dropoff_datetime string, passenger_count int,
    trip_distance double, start_lon double, start_lat double, rate_code int, store_and_forward string,
    end_lon double, end_lat double, payment_type string, fare_amt double, surcharge double, mta_tax double,
    tip_amt double, tolls_amt double, total_amt double""",
)
YELLOW_TRIPS_2010 = TripLayout(
    "yellow_trips_2010",
    YELLOW.name,
    """vendor_id string, pickup_datetime string, dropoff_datetime string, passenger_count bigint,
    trip_distance double, pickup_longitude double, pickup_latitude double, rate_code string,
    store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, payment_type bigint,
    fare_amount double, surcharge double, mta_tax double, tip_amount double, tolls_amount double,
    total_amount double""",
)
YELLOW_TRIPS = TripLayout(
    "yellow_trips",
    YELLOW.name,
    """vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, pulocationid bigint, dolocationid bigint,
    ratecodeid bigint, store_and_fwd_flag string, payment_type bigint, fare_amount double, extra double,
    mta_tax double, improvement_surcharge double, tip_amount double, tolls_amount double,
    total_amount double, congestion_surcharge double, airport_fee double""",
)
GREEN_TRIPS = TripLayout(
    "green_trips",
    GREEN.name,
    """vendorid bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,
    pulocationid bigint, dolocationid bigint, passenger_count bigint, trip_distance double,
    payment_type bigint, fare_amount double, tip_amount double, total_amount double""",
)
FHV_TRIPS = TripLayout(
    "fhv_trips",
    FOR_HIRE.name,
    """dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pulocationid bigint, dolocationid bigint, sr_flag int""",
)

YELLOW_LAYOUTS = (YELLOW_TRIPS_2009, YELLOW_TRIPS_2010, YELLOW_TRIPS)
TRIP_LAYOUTS = (HV_TRIPS, *YELLOW_LAYOUTS, GREEN_TRIPS, FHV_TRIPS)
COORDINATE_LAYOUTS = (YELLOW_TRIPS_2009, YELLOW_TRIPS_2010)
ZONE_LAYOUTS = (HV_TRIPS, YELLOW_TRIPS, GREEN_TRIPS, FHV_TRIPS)
LATEST_LAYOUT_BY_SERVICE = {layout.service: layout for layout in ZONE_LAYOUTS}

# Target schema for normalizing all yellow layouts: twenty fields, in their declared order.
NORMALIZED_YELLOW_SCHEMA = """vendor_id string, pickup_datetime string, dropoff_datetime string,
    passenger_count bigint, trip_distance double, pickup_longitude double, pickup_latitude double, rate_code string,
    store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, payment_type bigint,
    fare_amount double, surcharge double, mta_tax double, tip_amount double, tolls_amount double,
    total_amount double, congestion_surcharge double, airport_fee double"""

DOWNLOADS_SCHEMA = f"{HV_TRIPS.schema}, fetched_at timestamp_ntz"
PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, html string"
ZONES_SCHEMA = """location_id bigint, borough string, zone_name string, service_zone string,
    boundary array<struct<lon: double, lat: double>>"""

# Codes from the yellow taxi data dictionary.
VENDOR_CODES = (1, 2)
RATE_CODES = (1, 2, 3, 4, 5, 6)
STORE_AND_FORWARD_FLAGS = ("Y", "N")
PAYMENT_TYPES = {
    1: "card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}

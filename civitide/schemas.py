"""Schemas for all tables, messages and portal responses."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# GTFS schedule tables, each with an added extract timestamp.

STOP_TIMES = record(
    trip_id=TEXT,
    arrival_time=TEXT,
    departure_time=TEXT,
    stop_id=TEXT,
    stop_sequence=INT,
    stop_headsign=TEXT,
    pickup_type=TEXT,
    drop_off_type=TEXT,
    shape_dist_traveled=FLOAT,
    extract_time=TIMESTAMP,
)
TRIPS = record(
    trip_id=TEXT,
    route_id=TEXT,
    service_id=TEXT,
    trip_headsign=TEXT,
    trip_short_name=TEXT,
    direction_id=TEXT,
    block_id=TEXT,
    shape_id=TEXT,
    wheelchair_accessible=INT,
    bikes_allowed=INT,
    extract_time=TIMESTAMP,
)
STOPS = record(
    stop_id=TEXT,
    stop_code=TEXT,
    stop_name=TEXT,
    stop_desc=TEXT,
    stop_lat=DecimalType(8, 6),
    stop_lon=DecimalType(9, 6),
    zone_id=TEXT,
    stop_url=TEXT,
    location_type=INT,
    parent_station=TEXT,
    stop_timezone=TEXT,
    wheelchair_boarding=INT,
    extract_time=TIMESTAMP,
)
ROUTES = record(
    route_id=TEXT,
    agency_id=TEXT,
    route_short_name=TEXT,
    route_long_name=TEXT,
    route_desc=TEXT,
    route_type=TEXT,
    route_url=TEXT,
    route_color=TEXT,
    route_text_color=TEXT,
    extract_time=TIMESTAMP,
)
SHAPES = record(
    shape_id=TEXT,
    shape_pt_lat=FLOAT,
    shape_pt_lon=FLOAT,
    shape_pt_sequence=INT,
    shape_dist_traveled=FLOAT,
    extract_time=TIMESTAMP,
)
AGENCY = record(
    agency_id=TEXT,
    agency_name=TEXT,
    agency_url=TEXT,
    agency_timezone=TEXT,
    agency_lang=TEXT,
    agency_phone=TEXT,
    agency_fare_url=TEXT,
    agency_email=TEXT,
    extract_time=TIMESTAMP,
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
CALENDAR = record(
    service_id=TEXT,
    **dict.fromkeys(WEEKDAYS, TEXT),
    start_date=DATE,
    end_date=DATE,
    extract_time=TIMESTAMP,
)
CALENDAR_DATES = record(
    service_id=TEXT, date=DATE, exception_type=INT, extract_time=TIMESTAMP
)

NETWORK_TABLES = {
    "stop_times": STOP_TIMES,
    "trips": TRIPS,
    "stops": STOPS,
    "routes": ROUTES,
    "shapes": SHAPES,
}
CALENDAR_TABLES = {
    "agency": AGENCY,
    "calendar": CALENDAR,
    "calendar_dates": CALENDAR_DATES,
}
SCHEDULE_TABLES = NETWORK_TABLES | CALENDAR_TABLES
SCHEDULE_FILES = record(file_name=TEXT, extract_time=TIMESTAMP, content=TEXT)

# Live feeds. If a record is delivered more than once, the later delivery has the higher seq_no.

DELIVERY = record(seq_no=LONG, received_at=TIMESTAMP)
PREDICTION = record(
    message_id=TEXT,
    route_id=TEXT,
    route_title=TEXT,
    stop_tag=TEXT,
    stop_title=TEXT,
    trip_tag=TEXT,
    is_departure=BOOLEAN,
    is_affected_by_layover=BOOLEAN,
    vehicle=TEXT,
    block=TEXT,
    dir_tag=TEXT,
    branch=TEXT,
    arriving_in_minutes=INT,
    arriving_in_seconds=INT,
    arriving_on_epoch_time=LONG,
    published_epoch_time=LONG,
)
FEED_STOP = record(tag=TEXT, id=TEXT, longitude=TEXT, latitude=TEXT, name=TEXT)
POST = record(
    id=TEXT,
    created_at=TEXT,
    text=TEXT,
    full_text=TEXT,
    favorited=BOOLEAN,
    retweeted=BOOLEAN,
    possibly_sensitive=BOOLEAN,
    lang=TEXT,
    timestamp_ms=TEXT,
    quote_count=LONG,
    reply_count=LONG,
    retweet_count=LONG,
    favorite_count=LONG,
    user_id=LONG,
    user_name=TEXT,
    user_screen_name=TEXT,
    user_location=TEXT,
    user_url=TEXT,
    user_description=TEXT,
    user_translator_type=TEXT,
    user_protected=BOOLEAN,
    user_verified=BOOLEAN,
    user_followers_count=LONG,
    user_friends_count=LONG,
    user_listed_count=LONG,
    user_favourites_count=LONG,
    user_statuses_count=LONG,
    user_created_at=TEXT,
    user_geo_enabled=BOOLEAN,
    user_contributors_enabled=BOOLEAN,
    user_is_translator=BOOLEAN,
    user_default_profile=BOOLEAN,
    hashtags=TEXT,
    retweet_of_id=TEXT,
    in_reply_to_id=TEXT,
    in_reply_to_screen_name=TEXT,
    in_reply_to_user_id=LONG,
)
WIRE_POST = drop_fields(POST, "full_text", "possibly_sensitive", "hashtags")

# Sensor payloads.

_PRECIPITATION = record(oneHour=DOUBLE, threeHours=DOUBLE)
WEATHER = record(
    coord=record(lon=DOUBLE, lat=DOUBLE),
    base=TEXT,
    weather=ArrayType(record(id=LONG, main=TEXT, description=TEXT, icon=TEXT)),
    main=record(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=LONG,
        humidity=LONG,
        sea_level=LONG,
        grnd_level=LONG,
    ),
    visibility=LONG,
    wind=record(speed=DOUBLE, deg=LONG, gust=DOUBLE),
    clouds=record(all=LONG),
    rain=_PRECIPITATION,
    snow=_PRECIPITATION,
    dt=LONG,
    sys=record(type=LONG, id=LONG, country=TEXT, sunrise=LONG, sunset=LONG),
    timezone=LONG,
    id=LONG,
    name=TEXT,
    cod=LONG,
)

_HEART_ZONE = record(caloriesOut=DOUBLE, max=LONG, min=LONG, minutes=LONG, name=TEXT)
_HEART_DAY = record(
    dateTime=TEXT,
    value=record(
        customHeartRateZones=ArrayType(TEXT),
        heartRateZones=ArrayType(_HEART_ZONE),
        restingHeartRate=LONG,
    ),
)
HEARTBEAT = record(
    time=TEXT,
    value=LONG,
    date=TEXT,
    interval=LONG,
    granularity=TEXT,
    userID=TEXT,
    eventTimestamp=LONG,
    requestTimestamp=LONG,
)
HEART_RATE = record(
    userID=TEXT,
    requestTimestamp=LONG,
    activitiesHeart=ArrayType(_HEART_DAY),
    activitiesHeartIntraday=record(
        dataset=ArrayType(HEARTBEAT), datasetInterval=LONG, datasetType=TEXT
    ),
)

# Open-data portals (CKAN Action API). Each portal populates only a subset of the package fields.

PORTAL = record(site_name=TEXT, api_url=TEXT, site_url=TEXT, portal_url=TEXT)
RESOURCE = record(
    id=TEXT,
    name=TEXT,
    url=TEXT,
    format=TEXT,
    datastore_active=TEXT,
    last_modified=TEXT,
    created=TEXT,
    datastore_resource_id=TEXT,
)
PACKAGE = record(
    id=TEXT,
    name=TEXT,
    title=TEXT,
    notes=TEXT,
    excerpt=TEXT,
    limitations=TEXT,
    topics=TEXT,
    keywords=record(en=ArrayType(TEXT), fr=ArrayType(TEXT)),
    organization=record(name=TEXT),
    date_published=TEXT,
    metadata_created=TEXT,
    refresh_rate=TEXT,
    update_frequency=TEXT,
    owner_division=TEXT,
    owner_email=TEXT,
    author=TEXT,
    author_email=TEXT,
    maintainer=TEXT,
    mantainer=TEXT,
    maintainer_email=TEXT,
    information_url=TEXT,
    is_retired=TEXT,
    license_id=TEXT,
    license_title=TEXT,
    license_url=TEXT,
    resources=ArrayType(RESOURCE),
)
PORTAL_RESPONSES = {
    "package_search": record(result=record(count=LONG, results=ArrayType(PACKAGE))),
    "organization_list": record(result=ArrayType(TEXT)),
    "organization_show": record(
        result=record(name=TEXT, display_name=TEXT, approval_status=TEXT, state=TEXT)
    ),
    "datastore_search": record(
        result=record(
            fields=ArrayType(record(id=TEXT, type=TEXT, info=record(notes=TEXT)))
        )
    ),
}

# The raw layer: one Parquet file or directory per entry.

RAW_TABLES = {
    **NETWORK_TABLES,
    "schedule_files": SCHEDULE_FILES,
    "arrival_messages": record(DELIVERY, PREDICTION),
    "stop_map": record(record(seq_no=LONG), FEED_STOP),
    "posts": record(DELIVERY, POST),
    "watch_arrivals": record(DELIVERY, PREDICTION),
    "watch_posts": record(DELIVERY, POST),
    "sensor_messages": record(DELIVERY, topic=TEXT, payload=TEXT),
    "portal_packages": record(
        record(seq_no=LONG, fetched_at=TIMESTAMP, site_name=TEXT, portal_url=TEXT),
        PACKAGE,
    ),
    "portal_replies": record(
        record(seq_no=LONG), PORTAL, endpoint=TEXT, argument=TEXT, status=INT, body=TEXT
    ),
}

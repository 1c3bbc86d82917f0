"""Factories for valid raw table rows, with keyword overrides. All data is synthetic."""

import json
from datetime import timedelta

from civitide.defaults import AS_OF
from civitide.operators.social.feed import OPTIONAL_FIELDS
from civitide.schemas import BOOLEAN, LONG, POST, TEXT
from tests.support import utc

NOW_MILLIS = int(AS_OF.timestamp()) * 1000
EXTRACT_TIME = utc("2024-01-07 06:15:00")
OLD_EXTRACT_TIME = utc("2023-11-26 06:15:00")
CITY = "Test Toronto Shelf"
PROVINCE = "Test Ontario Records"


def at(seconds: float):
    """Return the default report timestamp, ``AS_OF``, offset by ``seconds``."""
    return AS_OF + timedelta(seconds=seconds)


def prediction(
    seq_no: int, message_id="m", arrives=600.0, published=-60.0, **fields
) -> dict:
    """Build a prediction row. ``arrives`` and ``published`` are in seconds after ``AS_OF``."""
    return {
        "seq_no": seq_no,
        "received_at": at(published + 1),
        "message_id": message_id,
        "route_id": "7",
        "route_title": "7 Harbour",
        "stop_tag": "tag",
        "stop_title": "Quay",
        "trip_tag": "t",
        "is_departure": False,
        "is_affected_by_layover": False,
        "vehicle": "v",
        "block": "b",
        "dir_tag": "7_0",
        "branch": "7",
        "arriving_in_minutes": int(arrives - published) // 60,
        "arriving_in_seconds": int(arrives - published),
        "arriving_on_epoch_time": NOW_MILLIS + round(arrives * 1000),
        "published_epoch_time": NOW_MILLIS + round(published * 1000),
    } | fields


def feed_stop(seq_no=1, tag="tag", id="100", **fields) -> dict:
    return {"seq_no": seq_no, "tag": tag, "id": id} | fields


def trip(trip_id="t", **fields) -> dict:
    defaults = {
        "route_id": "r",
        "service_id": "1",
        "direction_id": "0",
        "wheelchair_accessible": 1,
    }
    return {"trip_id": trip_id, "extract_time": EXTRACT_TIME} | defaults | fields


def stop_time(
    trip_id="t", stop_id="s", time="12:00:00", stop_sequence=1, **fields
) -> dict:
    key_fields = {
        "trip_id": trip_id,
        "stop_id": stop_id,
        "stop_sequence": stop_sequence,
    }
    return (
        key_fields
        | {"arrival_time": time, "departure_time": time, "extract_time": EXTRACT_TIME}
        | fields
    )


def stop(stop_id="s", **fields) -> dict:
    return {
        "stop_id": stop_id,
        "stop_code": "100",
        "extract_time": EXTRACT_TIME,
    } | fields


def route(route_id="r", **fields) -> dict:
    defaults = {
        "route_short_name": "7",
        "route_type": "3",
        "extract_time": EXTRACT_TIME,
    }
    return {"route_id": route_id} | defaults | fields


def schedule_file(file_name: str, *lines: str, extract_time=EXTRACT_TIME) -> dict:
    return {
        "file_name": file_name,
        "extract_time": extract_time,
        "content": "\n".join(lines),
    }


CALENDAR_HEADER = "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date"
WEEKDAY_CALENDAR = schedule_file(
    "calendar.txt", CALENDAR_HEADER, "1,1,1,1,1,1,0,0,20240108,20240121"
)


def post(seq_no: int, id="1", sent=0.0, user_id=1, name="rider", **fields) -> dict:
    """Build a post row. ``sent`` is in seconds after ``AS_OF``."""
    defaults_by_type = {TEXT: "x", LONG: 0, BOOLEAN: False}
    required_fields = {
        f.name: defaults_by_type[f.dataType]
        for f in POST
        if f.name not in OPTIONAL_FIELDS
    }
    post_fields = {
        "seq_no": seq_no,
        "received_at": at(sent + 1),
        "id": id,
        "timestamp_ms": str(NOW_MILLIS + round(sent * 1000)),
        "user_id": user_id,
        "user_screen_name": name,
    }
    return required_fields | post_fields | fields


def sensor_message(seq_no: int, topic: str, payload) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "seq_no": seq_no,
        "received_at": at(seq_no),
        "topic": topic,
        "payload": text,
    }


def weather(seconds=0, **fields) -> dict:
    temperatures = {"temp": -2.5, "feels_like": -6, "temp_min": -3.0, "temp_max": -1.0}
    return {
        "coord": {"lon": -79.4, "lat": 43.7},
        "main": temperatures | {"pressure": 1013, "humidity": 70},
        "visibility": 10000,
        "wind": {"speed": 3.5, "deg": 270},
        "clouds": {"all": 40},
        "dt": NOW_MILLIS // 1000 + seconds,
        "sys": {"country": "CA", "sunrise": 1705409000, "sunset": 1705442000},
        "timezone": -18000,
        "name": "Quayside",
    } | fields


def heart_rate(*samples: dict, **fields) -> dict:
    zones = [{"name": "Rest", "min": 30, "max": 100, "minutes": 2, "caloriesOut": 1.5}]
    daily_summary = {
        "dateTime": "2024-01-16",
        "value": {"heartRateZones": zones, "restingHeartRate": 60},
    }
    intraday = {"dataset": list(samples), "datasetInterval": 1, "datasetType": "minute"}
    return {
        "userID": "u",
        "requestTimestamp": NOW_MILLIS,
        "activitiesHeart": [daily_summary],
        "activitiesHeartIntraday": intraday,
    } | fields


def resource(id, datastore_ref=None, **fields) -> dict:
    base_fields = {"id": id, "name": f"file {id}", "url": f"https://files.example/{id}"}
    return (
        base_fields | {"format": "CSV", "datastore_resource_id": datastore_ref} | fields
    )


def visit(
    seq_no: int, name: str, *resources: dict, site=CITY, org="parks", **fields
) -> dict:
    return {
        "seq_no": seq_no,
        "fetched_at": utc("2024-01-09 00:00:00"),
        "site_name": site,
        "portal_url": "https://portal.example/",
        "id": f"id-{name}",
        "name": name,
        "title": name.title(),
        "organization": {"name": org},
        "resources": list(resources),
    } | fields


def reply(seq_no: int, endpoint: str, argument, result, site=CITY, **fields) -> dict:
    return {
        "seq_no": seq_no,
        "site_name": site,
        "api_url": "https://portal.example/api/",
        "site_url": "https://admin.portal.example/",
        "portal_url": "https://portal.example/",
        "endpoint": endpoint,
        "argument": argument,
        "status": 200,
        "body": json.dumps({"success": True, "result": result}),
    } | fields


def organization_replies(first_seq_no=1, site=CITY, org="parks") -> list[dict]:
    details = {
        "name": org,
        "display_name": org.title(),
        "approval_status": "ok",
        "state": "active",
    }
    return [
        reply(first_seq_no, "organization_list", None, [org], site),
        reply(first_seq_no + 1, "organization_show", org, details, site),
    ]

"""Edge-case rows for a small raw layer. All data, including the corrupted text, is synthetic."""

import json
from decimal import Decimal
from itertools import count

from tests import samples
from tests.samples import (
    CITY,
    EXTRACT_TIME,
    OLD_EXTRACT_TIME,
    PROVINCE,
    stop_time,
    resource,
    stop,
    trip,
    visit,
)


def tables() -> dict[str, list[dict]]:
    """Return the rows of each raw table, keyed by table name."""
    return (
        _schedule_tables()
        | _feed_tables()
        | _portals()
        | {"posts": _posts(), "sensor_messages": _sensor_messages()}
    )


def _stop_at(stop_id: str, lat: str, lon: str, **fields) -> dict:
    return stop(stop_id, stop_lat=Decimal(lat), stop_lon=Decimal(lon), **fields)


def _schedule_tables() -> dict[str, list[dict]]:
    def make_point(sequence, lat, distance_km, shape_id="line"):
        point_fields = {
            "shape_pt_lat": lat,
            "shape_pt_lon": -79.4,
            "shape_pt_sequence": sequence,
        }
        return {
            "shape_id": shape_id,
            "shape_dist_traveled": distance_km,
            "extract_time": EXTRACT_TIME,
        } | point_fields

    return {
        "routes": [
            samples.route(agency_id="A"),
            samples.route(agency_id="A"),
            samples.route(route_long_name="Older", extract_time=OLD_EXTRACT_TIME),
            samples.route("metro", route_type="1", route_color="", agency_id="gone"),
            samples.route("idle", route_short_name=None, route_type=None, agency_id=""),
        ],
        "stops": [
            _stop_at("s", "43.7", "-79.4", parent_station="hub"),
            _stop_at(
                "twin", "43.7", "-79.4", parent_station="hub", wheelchair_boarding=2
            ),
            _stop_at(
                "hub",
                "43.7",
                "-79.4",
                location_type=1,
                wheelchair_boarding=1,
                stop_code=None,
            ),
            _stop_at("east", "0.0", "179.9995", stop_code="200", parent_station=""),
            _stop_at("west", "0.0", "-179.9995", stop_code="300", parent_station=""),
            _stop_at("pole", "89.9995", "0", stop_code=None, parent_station="pole"),
            _stop_at(
                "beyond", "89.9995", "180", stop_code="400", parent_station="nowhere"
            ),
            stop("", stop_code="500", stop_timezone="Europe/Oslo"),
            stop(
                "area", location_type=4, parent_station="s", stop_timezone="Asia/Tokyo"
            ),
            stop("undated", extract_time=None),
        ],
        "trips": [
            trip(block_id="b", shape_id="line", trip_headsign="North"),
            trip(block_id="b", shape_id="line", trip_headsign="North"),
            trip(trip_headsign="", extract_time=OLD_EXTRACT_TIME),
            trip("night", block_id="b", direction_id=None, shape_id=""),
            trip("back", route_id="metro", block_id="b", shape_id="lost"),
            trip("long", route_id=None, block_id="b", wheelchair_accessible=None),
            trip("next"),
            trip("bare", service_id=None),
            trip("dropped", extract_time=OLD_EXTRACT_TIME),
        ],
        "stop_times": [
            stop_time("t", "s", "11:50:00", 1, shape_dist_traveled=0.0),
            stop_time("t", "s", "11:50:00", 1, shape_dist_traveled=0.0),
            stop_time(
                "t",
                "twin",
                "",
                2000,
                shape_dist_traveled=0.5,
                stop_headsign=' a, "b"\n é ',
            ),
            stop_time(
                "t", "pole", "11:55:00\n", 3000, shape_dist_traveled=9.0, pickup_type=""
            ),
            stop_time("t", "east", "12:10:00", 5000, shape_dist_traveled=2.0),
            stop_time("t", "east", "12:05:00", 1, extract_time=OLD_EXTRACT_TIME),
            stop_time("night", "s", "12:00:00", -5),
            stop_time("night", "east", "24:30:00", 7),
            stop_time("night", "west", "25:00:00", 7),
            stop_time("night", None, "12:60:00", None),
            stop_time("back", "s", "9:00:00", 1, shape_dist_traveled=3.0),
            stop_time("back", "west", "12:30:00", 2, shape_dist_traveled=3.0),
            stop_time("long", "s", "10:00:00", 1),
            stop_time("long", "west", "8:10:00", 2),
            stop_time("long", "beyond", "8:20:00", 3),
            stop_time("long", "pole", "8:05:00", 4),
            stop_time("long", "missing", "noon", 5),
            stop_time("next", "s", "12:45:00", 1),
            stop_time("ghost", "s", "13:00:00", 1),
            stop_time("ghost", "s", "13:00:00", 1, extract_time=None),
        ],
        "shapes": [
            make_point(1, 43.70, 0.0),
            make_point(2, 43.72, 1.0),
            make_point(2, 43.71, 1.0),
            make_point(4000, 43.73, 0.5),
            make_point(9000, 43.74, 3.0),
            make_point(None, 43.75, 1.5),
            make_point(5, None, None),
            make_point(1, 43.70, None, "dot"),
        ],
        "schedule_files": [
            samples.WEEKDAY_CALENDAR,
            samples.schedule_file(
                "agency.txt",
                "\ufeffagency_timezone,agency_id,agency_name,motto\r",
                ",B,No zone,x\r",
                'America/Toronto,A,"Quay, ""Q"" Lines",go\r',
                "",
            ),
            samples.schedule_file(
                "calendar_dates.txt",
                "date,exception_type,service_id",
                "2024-01-17,2,1",
                "20240117,1,1",
                '20240301,1,"9"',
                "",
                "20240230,1,9",
                "20240118,3,9",
                "20240118,1",
                "20240118,1,9,extra",
            ),
            samples.schedule_file("notes.txt", "a", "b"),
        ],
    }


def _feed_tables() -> dict[str, list[dict]]:
    make_prediction = samples.prediction
    return {
        "stop_map": [
            samples.feed_stop(1, id="999"),
            samples.feed_stop(2, latitude="43.7", longitude="-79.4"),
            samples.feed_stop(3, "far", "200", latitude="0", longitude="1e2"),
            samples.feed_stop(4, "erased", "100"),
            samples.feed_stop(5, "erased", None, latitude="43.7001", longitude="-79.4"),
            samples.feed_stop(6, "wrap", "nope", latitude="0.0", longitude="180.0004"),
            samples.feed_stop(7, "blank", "", latitude="", longitude="n/a"),
            samples.feed_stop(8, None),
        ],
        "arrival_messages": [
            make_prediction(1, "a", 0, -900),
            make_prediction(2, "a", 0, -900),
            make_prediction(3, "b", 29.999, -100),
            make_prediction(4, "b", 5000, -200),
            make_prediction(5, "b", 1, -50, vehicle=None),
            make_prediction(6, "c", 270, 200, trip_tag="night", vehicle="w"),
            make_prediction(7, "d", 900, -2100.001, stop_tag="far", branch="7 "),
            make_prediction(8, "e", 930.5, 800, stop_tag="far"),
            make_prediction(9, "f", published_epoch_time=10**13),
            make_prediction(10, "g", arriving_on_epoch_time=-1, route_title=None),
            make_prediction(11, None),
            make_prediction(12, "h", stop_tag="erased", published_epoch_time=0),
            make_prediction(13, "i", arriving_on_epoch_time=2**62),
            make_prediction(14, "j", 3599.9, 900, trip_tag="next"),
            make_prediction(15, "k", 3600, 900, trip_tag="ghost", route_id=""),
        ],
    }


def _posts() -> list[dict]:
    post, large_user_id = samples.post, 2**53 + 1
    return [
        post(
            1,
            "10",
            0,
            large_user_id,
            text="Route 7! route 7, ROUTE 8a, reroute 9",
            hashtags=" É,é,,b ",
        ),
        post(
            2,
            "2",
            0,
            large_user_id,
            "renamed",
            user_location="east TORONTO",
            full_text="",
        ),
        post(
            3,
            "3",
            86400,
            large_user_id,
            hashtags="É",
            in_reply_to_id="10",
            in_reply_to_user_id=large_user_id,
        ),
        post(
            4, "4", 7200, 2, "TTChelps", in_reply_to_id="10", possibly_sensitive=False
        ),
        post(5, "5", 7200.001, 2, "TTChelps", in_reply_to_id="10", retweet_of_id="6"),
        post(6, "6", 50, 3, "TTCnotices", text='route 7\n"quoted" \\ 🚋'),
        post(7, "7", 40, 4, "ttcnotices", retweet_of_id="6", user_followers_count=5),
        post(8, "8", 60, 4, "ttcnotices", retweet_of_id="6", possibly_sensitive=True),
        post(9, "loop-a", 1, 5, in_reply_to_id="loop-b"),
        post(10, "loop-b", 2, 6, in_reply_to_id="loop-a"),
        post(11, "tail", 3, 6, in_reply_to_id="loop-b"),
        post(12, "self", 4, 6, in_reply_to_id="self", text=""),
        post(13, "orphan", 9, 7, in_reply_to_id="absent", text="edited"),
        post(14, "orphan", 8, 7, in_reply_to_id="absent", text="original"),
        post(15, "15", timestamp_ms="1705424400000\n"),
        post(16, "16", timestamp_ms="١٢٣", lang=None),
        post(17, None, timestamp_ms="9" * 19),
    ]


def _sensor_messages() -> list[dict]:
    weather = samples.weather
    heart_rate = samples.heart_rate
    rising_readings = [
        {"time": f"23:{minute}:00", "value": 120 + minute} for minute in (50, 55)
    ]
    next_day_reading = {"time": "00:00:00", "value": 120, "date": "2024-01-17"}
    edge_case_readings = [
        {"time": "24:00:00", "value": 70},
        {"time": "8:00:00", "value": 70},
        {"time": "09:00:00", "value": None},
        None,
        {"time": "soon", "value": 71, "eventTimestamp": 5, "userID": "other"},
        {"time": "09:01:00", "value": 72, "granularity": "second", "interval": 15},
    ]
    payloads_by_topic = {
        "weather": [
            weather(-10800, rain={"oneHour": 0.5}),
            weather(-10800, rain={"oneHour": 0.0}, snow={"threeHours": 2}),
            weather(100, rain="heavy", snow={"oneHour": "1"}, base=7, extra=[1]),
            {"weather": [1, {"id": "x"}, [2]], "cod": "200", "rain": [{}]}
            | weather(110),
            {"weather": {"id": [1]}, "snow": {"oneHour": {"m": 1}, "threeHours": 1}}
            | weather(120),
            weather(200, name=5),
            weather(300, visibility="far"),
            weather(400, visibility=1.5),
            json.dumps(weather(500))[:-1],
            json.dumps(weather(600)) + " trailing",
            json.dumps([weather(700)]),
            json.dumps(weather(800)).replace('"', "'"),
            "",
            None,
        ],
        "heart_rate": [
            heart_rate(*rising_readings, next_day_reading, *edge_case_readings),
            heart_rate({"time": "09:01:00", "value": 99}, requestTimestamp=1),
            heart_rate({"time": "10:00:00", "value": 80}, userID=None),
            heart_rate({"time": "10:01:00", "value": 80}, requestTimestamp=None),
            heart_rate({"time": "10:02:00", "value": 80}, activitiesHeart=[]),
            heart_rate({"time": "10:03:00", "value": "80"}),
            heart_rate({"time": "10:04:00", "value": 80}, userID=7),
            heart_rate(userID="idle"),
            '{"errors": ["try later"]}',
            "<html>",
        ],
        "other": [weather()],
    }
    seq_numbers = count(1)
    return [
        samples.sensor_message(next(seq_numbers), topic, payload)
        for topic, payloads in payloads_by_topic.items()
        for payload in payloads
    ]


def _portals() -> dict[str, list[dict]]:
    def make_datastore_resource(resource_id: str, target_id=None) -> dict:
        return resource(
            resource_id,
            target_id,
            datastore_active="TRUE\t",
            created="2020-05-01 12:30:45.9",
        )

    def make_schema_reply(
        seq_no: int, resource_id: str, *column_names, **fields
    ) -> dict:
        columns = [
            {"id": name, "type": "text", "info": {"notes": "&"}}
            for name in column_names
        ]
        return samples.reply(
            seq_no, "datastore_search", resource_id, {"fields": columns}, **fields
        )

    chained_resources = [resource(f"c{n}", f"c{n - 1}") for n in range(70)]
    incomplete_resources = [
        resource(None, name=" "),
        resource("n", name=""),
        resource("u", url=""),
    ]
    keywords = {"en": ["COVID-19", "Public Health", None, "", "Bus Stops"] * 6}
    return {
        "portal_packages": [
            visit(
                1,
                "chain",
                *chained_resources,
                topics="Bus Stops, b,",
                refresh_rate="DAILY",
            ),
            visit(2, "again", resource("c1"), resource("x", "c1"), resource("y", "x")),
            visit(
                3,
                "order",
                resource("early", "d1"),
                make_datastore_resource("d1"),
                make_datastore_resource("d2"),
                make_datastore_resource("d3"),
            ),
            visit(
                4,
                "order",
                make_datastore_resource("d1"),
                resource("late", "d1", format=None),
                is_retired="True",
            ),
            visit(
                5, "odd", resource("me", "me"), resource("f", "g"), resource("g"), None
            ),
            visit(6, "gaps", *incomplete_resources),
            visit(
                7,
                "same",
                id="same",
                title="A Title",
                notes="a/news\n& co",
                license_id="cc",
            ),
            visit(8, "same", id="same", title=""),
            visit(9, "homeless", resource("h"), organization=None),
            visit(10, "stranger", org="unlisted"),
            visit(11, "tagged", resource("z", "c0"), site=PROVINCE, keywords=keywords),
            visit(12, "unheard", site="No Replies!", resources=None),
            visit(
                13, "dated", date_published="2023-02-30", metadata_created="2020-01-01"
            ),
            visit(
                14,
                "old",
                metadata_created="2019-12-31T23:59:59-05",
                update_frequency="Yearly",
            ),
            visit(
                15,
                "bus",
                notes="Bus ridership, bus",
                license_id="cc",
                license_title="Free",
            ),
        ],
        "portal_replies": [
            *samples.organization_replies(1, CITY),
            *samples.organization_replies(3, PROVINCE),
            samples.reply(
                5, "organization_show", "parks", {"name": "parks", "state": "deleted"}
            ),
            samples.reply(6, "organization_show", "unlisted", {"name": "unlisted"}),
            samples.reply(
                7, "organization_list", None, ["silent"], site="Only Replies"
            ),
            make_schema_reply(8, "d1", "_id", "a", "B", "c", "d", "e", "a", None),
            make_schema_reply(
                9, "d1", "newer", body='{"result": {"fields": [{"id": "newer"}]}'
            ),
            make_schema_reply(10, "d1", "failed", status=500),
            make_schema_reply(11, "d2", "A", "b", "c", "d"),
            make_schema_reply(12, "d3", "d", "c", "b", "a"),
        ],
    }

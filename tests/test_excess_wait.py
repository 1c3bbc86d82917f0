"""Tests for excess wait time when the feed covers only a few scheduled stop times."""

from datetime import date

from civitide.operators.transit.performance import compute_excess_wait
from tests.samples import at, trip
from tests.support import frame, track_rows_shuffled, to_sorted_tuples


def test_each_scheduled_stop_time_is_shuffled_once(spark):
    """Trip 2 has no observed arrival, and trip 4 runs on a service missing from the calendar."""
    days = [date(2024, 1, day) for day in range(1, 21)]
    services_df = frame(
        spark, "service_date date, service_id string", [(day, "1") for day in days]
    )
    trips = [trip(str(n), service_id="extra" if n == 4 else "1") for n in range(50)]
    key_schema = "trip_id string, stop_code string"
    scheduled = [(str(n), "s", 600 * n) for n in range(50)]
    offsets_df = frame(spark, f"{key_schema}, offset_seconds int", scheduled)
    arrival_offsets = {0: 0, 1: 600, 3: 1800, 4: 2100, 5: 3000}
    observed = [
        (str(n), "s", days[0], at(offset), "7") for n, offset in arrival_offsets.items()
    ]
    arrival_schema = f"{key_schema}, service_date date, predicted_at timestamp, route_short_name string"
    arrivals_df = frame(
        spark, arrival_schema, [*observed, ("0", "s", days[1], at(86400), "7")]
    )

    with track_rows_shuffled(spark) as shuffle_counts:
        actual = to_sorted_tuples(
            compute_excess_wait(
                arrivals_df, offsets_df, frame(spark, "trips", trips), services_df
            )
        )
    assert actual == [("7", days[0], 3, 300.0, 350.0, 50.0)]
    assert sum(shuffle_counts) < 1.5 * len(days) * len(trips)

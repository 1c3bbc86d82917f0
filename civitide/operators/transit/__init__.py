"""Transit operators for the GTFS schedule, the live arrival feed, and analyses that join them.

The two sources use different identifiers. The feed's ``route_id`` matches the schedule's
``route_short_name``. The stop map resolves the feed's ``stop_tag`` to an ``id`` that matches the
schedule's ``stop_code``.
A *call* is a row of ``stop_times``: one trip stopping at one stop.
"""

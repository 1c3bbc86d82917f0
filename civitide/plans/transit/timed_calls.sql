-- uses: newest_stop_times, clock_times
SELECT c.*, a.seconds AS arrives, d.seconds AS departs
FROM newest_stop_times c
LEFT JOIN clock_times a ON a.clock = c.arrival_time
LEFT JOIN clock_times d ON d.clock = c.departure_time

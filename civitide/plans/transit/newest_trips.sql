SELECT DISTINCT * FROM trips WHERE extract_time = (SELECT max(extract_time) FROM trips)

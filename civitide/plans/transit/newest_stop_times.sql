SELECT DISTINCT * FROM stop_times WHERE extract_time = (SELECT max(extract_time) FROM stop_times)

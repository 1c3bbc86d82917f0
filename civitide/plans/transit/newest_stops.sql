SELECT DISTINCT * FROM stops WHERE extract_time = (SELECT max(extract_time) FROM stops)

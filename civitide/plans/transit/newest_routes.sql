SELECT DISTINCT * FROM routes WHERE extract_time = (SELECT max(extract_time) FROM routes)

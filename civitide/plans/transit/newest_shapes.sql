SELECT DISTINCT * FROM shapes WHERE extract_time = (SELECT max(extract_time) FROM shapes)

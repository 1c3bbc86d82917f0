-- uses: calendar_files_load
SELECT * FROM calendar_files_load l
WHERE is_valid
    AND extract_time = (SELECT max(extract_time) FROM schedule_files WHERE file_name = l.file_name)

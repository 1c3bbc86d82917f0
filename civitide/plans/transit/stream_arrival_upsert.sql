-- uses: arrival_table_upsert
SELECT * FROM arrival_table_upsert

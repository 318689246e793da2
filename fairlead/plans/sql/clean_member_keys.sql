-- uses: source_rows
SELECT table_name, raw_id, key AS member_id, count(*) AS row_count FROM source_rows GROUP BY ALL

-- uses: keyed_tables, source_rows, member_rows
SELECT
    table_name,
    count(whole_row) AS row_count,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
    count(whole_row) - count(key) AS missing_keys,
    count(*) FILTER (key != raw_id) AS respelled_keys,
    count(key) - count(account) AS orphan_rows,
    count(whole_row) - count(event_time) AS missing_times,
    count(*) FILTER (event_time > TIMESTAMP '2026-05-04 12:00:00') AS future_times,
    count(*) FILTER (loaded_at > changed_at + INTERVAL 48 HOUR) AS late_rows
FROM keyed_tables
LEFT JOIN source_rows USING (table_name)
LEFT JOIN (SELECT DISTINCT key AS account FROM member_rows) ON account = key
GROUP BY table_name

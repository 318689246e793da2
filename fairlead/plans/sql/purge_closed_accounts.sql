-- uses: keyed_tables, source_rows, accounts
SELECT
    table_name,
    count(whole_row) AS rows_before,
    count(closed) AS rows_deleted,
    count(DISTINCT closed) AS members_deleted,
    rows_before - rows_deleted AS rows_after
FROM keyed_tables
LEFT JOIN source_rows USING (table_name)
LEFT JOIN (SELECT member_id AS closed FROM accounts WHERE plain_status = 'Compte clos')
    ON closed = key
GROUP BY table_name

-- uses: message_rows, accounts
SELECT DISTINCT key AS member_id, sent_at::DATE AS click_day, region
FROM message_rows JOIN accounts ON accounts.member_id = key
WHERE season = '25/26' AND clicked AND sent_at IS NOT NULL AND eligible

-- uses: clean_keys
SELECT DISTINCT lead_deliveries.*, key FROM lead_deliveries LEFT JOIN clean_keys ON raw = member_id

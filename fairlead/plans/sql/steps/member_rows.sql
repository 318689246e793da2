-- uses: clean_keys
SELECT members.*, key FROM members LEFT JOIN clean_keys ON raw = member_id

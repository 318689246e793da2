-- uses: clean_keys
SELECT chats.*, key FROM chats LEFT JOIN clean_keys ON raw = member_id

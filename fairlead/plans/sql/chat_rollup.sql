-- uses: chat_sums
SELECT * EXCLUDE (as_of) FROM chat_sums

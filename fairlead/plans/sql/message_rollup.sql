-- uses: message_sums
SELECT * EXCLUDE (as_of) FROM message_sums

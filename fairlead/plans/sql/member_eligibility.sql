-- uses: accounts
SELECT member_id, consent, adult, active, eligible, estimated_age FROM accounts

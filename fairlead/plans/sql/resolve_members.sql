-- uses: accounts
SELECT * EXCLUDE (as_of, plain_status, days_old, adult, active, eligible, estimated_age)
FROM accounts

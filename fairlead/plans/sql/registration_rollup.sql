-- uses: registration_sums
SELECT * EXCLUDE (as_of) FROM registration_sums

-- uses: scored
SELECT member_id, life_moment FROM scored

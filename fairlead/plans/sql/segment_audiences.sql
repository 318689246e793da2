-- uses: ranked_leads
SELECT
    member_id, life_moment, lead_class, composite_score,
    consent, optin_finance, optin_housing, optin_coaching, as_of
FROM ranked_leads
WHERE CASE life_moment
    WHEN 'financial_entry' THEN optin_finance
    WHEN 'housing_transition' THEN optin_housing
    WHEN 'coaching' THEN optin_coaching
    ELSE true
END

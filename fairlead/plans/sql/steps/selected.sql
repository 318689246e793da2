-- uses: ranked_leads, selections
SELECT *
FROM selections
JOIN ranked_leads ON CASE selection
    WHEN 'everyone' THEN true
    WHEN 'hot' THEN lead_class = 'A'
    WHEN 'absent' THEN no_show
    WHEN 'local' THEN region = 'Monts-Quervelle'
    WHEN 'narrow' THEN lead_class = 'B' AND region = 'Val-d''Orbrune'
        AND level_label = 'Terminale voie Azur' AND recency_bucket = '8-30d' AND NOT no_show
    WHEN 'nowhere' THEN region = 'Nulle-Contrée'
END

-- uses: global_kpis, class_distribution, segment_distribution, region_scores, recency_distribution
-- uses: noshow_by_level, campaign_click_rate, weekly_chats, facet_values
SELECT 'kpis' AS section, '' AS item, measure, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM global_kpis)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'abc_distribution', lead_class, 'members', members
FROM class_distribution
WHERE population = 'leads'
UNION ALL
SELECT 'life_moments', life_moment, 'leads', leads FROM segment_distribution
UNION ALL
SELECT 'region_scores', region, unnest(['leads', 'mean_score']), unnest([leads, mean_score])
FROM region_scores
UNION ALL
SELECT 'recency_buckets', recency_bucket, 'leads', leads FROM recency_distribution
UNION ALL
SELECT
    'noshow_by_level', level,
    unnest(['total', 'no_shows', 'no_show_rate']), unnest([total, no_shows, no_show_rate])
FROM noshow_by_level
UNION ALL
SELECT 'crm_campaigns', service, unnest(['sent', 'click_rate']), unnest([sent, click_rate])
FROM campaign_click_rate
UNION ALL
SELECT 'chatbot_weekly', week, unnest(['sessions', 'ended']), unnest([sessions, ended])
FROM weekly_chats
UNION ALL
SELECT 'top_leads', member_id, 'composite_score', composite_score
FROM ranked_leads
WHERE lead_order <= 20
UNION ALL
SELECT 'filter_options', value, facet, position FROM facet_values

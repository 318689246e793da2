-- uses: profiles
SELECT
    count(*) AS profiles,
    count(region) AS with_region,
    with_region / nullif(count(*), 0) AS region_share,
    count(domain) AS with_domain,
    with_domain / nullif(count(*), 0) AS domain_share,
    count(*) FILTER (no_show) AS no_shows,
    no_shows / nullif(count(*), 0) AS no_show_share,
    count(*) FILTER (email_opened) AS opened,
    count(*) FILTER (email_clicked) AS clicked,
    count(*) FILTER (chatbot_sessions > 0) AS chatted
FROM profiles

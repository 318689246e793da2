-- uses: scored
SELECT
    count(*) AS profiles,
    round_even(sum(cents) / count(*), 0) / 100 AS mean_score,
    round_even(stddev_samp(cents), 0) / 100 AS std_score,
    min(composite_score) AS min_score,
    round_even(quantile_cont(cents, 0.25), 0) / 100 AS p25,
    round_even(quantile_cont(cents, 0.50), 0) / 100 AS p50,
    round_even(quantile_cont(cents, 0.75), 0) / 100 AS p75,
    max(composite_score) AS max_score
FROM scored

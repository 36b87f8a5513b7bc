-- uses: scored
SELECT tags, count(*) AS n_entities, quantile_cont(total, 0.25) AS q1,
       quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
FROM scored
WHERE total IS NOT NULL
GROUP BY tags

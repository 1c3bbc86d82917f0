-- uses: portal_answers
SELECT r.site_name, r.endpoint, count(DISTINCT [r.argument]) AS calls,
    calls - count(DISTINCT [r.argument]) FILTER (a.seq_no IS NOT NULL) AS unanswered_calls,
    count(*) AS replies, count(*) FILTER (r.status IS NULL) AS timeouts,
    count(*) FILTER (r.status <> 200) AS errors,
    count(*) FILTER (r.status = 200 AND a.seq_no IS NULL) AS cut_off
FROM portal_replies r LEFT JOIN portal_answers a ON a.seq_no = r.seq_no
GROUP BY r.site_name, r.endpoint

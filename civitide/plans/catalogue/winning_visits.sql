-- uses: judged_visits
SELECT * FROM judged_visits
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY qualified_name ORDER BY seq_no DESC) = 1

WITH RECURSIVE wanted AS MATERIALIZED (
    SELECT call_id, account_id, api_name, micros, coalesce(rate_limit, 60) AS quota,
           row_number() OVER (PARTITION BY account_id, api_name ORDER BY sent_at, call_id) AS place
    FROM calls LEFT JOIN stored_limits USING (account_id, api_name)
    WHERE purpose = 'data' AND attempt = 0
),
planned AS (
    SELECT *, micros AS planned_us FROM wanted WHERE quota <= 0 OR place <= quota
    UNION ALL
    SELECT w.*, greatest(w.micros, p.planned_us + 60000000)
    FROM planned p JOIN wanted w
      ON w.account_id = p.account_id AND w.api_name = p.api_name AND w.place = p.place + p.quota
    WHERE p.quota > 0
)
SELECT call_id, account_id, api_name, make_timestamp(planned_us) AS planned_at,
       planned_us - micros AS delay_us
FROM planned

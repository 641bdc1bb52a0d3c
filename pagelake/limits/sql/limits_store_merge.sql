WITH last_changes AS (
    SELECT * FROM limit_changes WHERE change_kind IN ('save', 'remove')
    QUALIFY row_number() OVER (PARTITION BY account_id, api_name
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id, api_name, limit_per_request, rate_limit, last_updated
FROM stored_limits ANTI JOIN last_changes USING (account_id, api_name)
UNION ALL
SELECT account_id, api_name, limit_per_request, rate_limit,
       strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m-%d %H:%M:%S')
FROM last_changes WHERE change_kind = 'save'

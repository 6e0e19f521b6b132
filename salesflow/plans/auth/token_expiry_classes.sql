WITH sellers AS (
    SELECT
        *,
        date_diff('second', TIMESTAMP '2025-12-01', date_trunc('second', expires_at)) AS seconds_left
    FROM stored_sellers
    FULL JOIN stored_tokens USING (seller_id)
)
SELECT
    seller_id,
    CASE
        WHEN access_token != '' AND seconds_left > 60 THEN 'valid'
        WHEN refresh_token != '' THEN 'refreshable'
        ELSE 'not_connected'
    END AS token_class,
    seconds_left,
    revoked_at IS NOT NULL AS revoked
FROM sellers

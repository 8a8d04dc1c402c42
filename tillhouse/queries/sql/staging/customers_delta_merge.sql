WITH best AS (
    SELECT DISTINCT ON (customer_id, is_delta) *, ingestion_timestamp >= '2026-01-01' AS is_delta
    FROM valid_customers
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), actions AS (
    SELECT
        customer_id,
        CASE
            WHEN stored.is_delta IS NULL THEN 'inserted'
            WHEN delta.is_delta IS NULL THEN 'kept'
            WHEN coalesce(stored.updated_at, 'infinity') > coalesce(delta.updated_at, 'infinity') THEN 'stale'
            ELSE 'updated'
        END AS action
    FROM (FROM best WHERE NOT is_delta) AS stored FULL JOIN (FROM best WHERE is_delta) AS delta USING (customer_id)
)
SELECT * EXCLUDE (ingestion_timestamp, written, texts, is_delta)
FROM actions JOIN best USING (customer_id)
WHERE is_delta = (action IN ('inserted', 'updated'))

WITH runs (run, cutoff, run_date) AS (
    VALUES
        (1, TIMESTAMP '2024-12-31 23:59:59', DATE '2024-12-31'),
        (2, TIMESTAMP '2025-12-31 23:59:59', DATE '2025-12-31'),
        (3, TIMESTAMP '2026-06-30 12:00:00', DATE '2026-06-30'),
        (4, TIMESTAMP 'infinity', DATE '2026-06-30')
), states AS (
    SELECT DISTINCT ON (run, customer_id)
        *,
        upper(sha256(concat(first_name, '|', last_name, '|', email, '|', city, '|', customer_segment))) AS record_hash
    FROM valid_customers JOIN runs ON ingestion_timestamp <= cutoff
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), changes AS (
    FROM states QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY customer_id ORDER BY run)
)
SELECT
    customer_id,
    (row_number() OVER by_run)::INTEGER AS version,
    first_name, last_name, email, phone, city, country, customer_segment, registration_date,
    run_date AS effective_from,
    lead(run_date) OVER by_run - 1 AS effective_to,
    (lead(run_date) OVER by_run IS NULL)::INTEGER AS is_current,
    record_hash
FROM changes
WINDOW by_run AS (PARTITION BY customer_id ORDER BY run)

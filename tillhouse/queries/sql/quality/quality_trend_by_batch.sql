WITH first_loads AS (
    SELECT table_name, batch_id, min(ingestion_timestamp) AS first_load FROM raw_rule_outcomes GROUP BY ALL
), batches AS (
    SELECT table_name, rule_name, batch_id, count(*) AS records_checked, count(*) FILTER (fails) AS records_failed
    FROM raw_rule_outcomes
    GROUP BY ALL
), compared AS (
    SELECT
        batches.*,
        (round(10000 * records_failed / records_checked) / 100)::DECIMAL(5, 2) AS failure_percentage,
        coalesce(sum(records_checked) OVER baseline, 0)::BIGINT AS baseline_checked,
        coalesce(sum(records_failed) OVER baseline, 0)::BIGINT AS baseline_failed
    FROM batches JOIN first_loads USING (table_name, batch_id)
    WINDOW baseline AS (PARTITION BY rule_name ORDER BY first_load, batch_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    records_failed >= 5 AND baseline_checked > 0
        AND records_failed * baseline_checked > 3 * baseline_failed * records_checked AS spike
FROM compared

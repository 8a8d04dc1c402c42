WITH runs AS (
    SELECT DISTINCT customer_id, ingestion_timestamp::DATE AS run_date FROM valid_customers
), states AS (
    SELECT DISTINCT ON (run_date, customer_id) customer_id, run_date, customer_segment
    FROM valid_customers JOIN runs USING (customer_id)
    WHERE ingestion_timestamp::DATE <= run_date
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), stays AS (
    FROM states
    WINDOW by_run AS (PARTITION BY customer_id ORDER BY run_date)
    QUALIFY row_number() OVER by_run = 1 OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER by_run
), moves AS (
    SELECT
        year(run_date)::INTEGER AS year,
        lag(customer_segment) OVER by_stay AS from_segment,
        customer_segment AS to_segment,
        run_date - lag(run_date) OVER by_stay AS days_stayed
    FROM stays
    WINDOW by_stay AS (PARTITION BY customer_id ORDER BY run_date)
)
SELECT
    year, from_segment, to_segment,
    count(*) AS move_count,
    (round(100 * sum(days_stayed) / count(*)) / 100)::DECIMAL(20, 2) AS average_days_before_move
FROM moves
WHERE days_stayed IS NOT NULL
GROUP BY year, from_segment, to_segment

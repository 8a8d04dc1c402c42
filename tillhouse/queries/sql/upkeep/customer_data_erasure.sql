WITH active AS (
    SELECT customer_id FROM typed_customers WHERE updated_at >= '2023-07-01'
    UNION SELECT customer_id FROM typed_orders WHERE order_date >= '2023-07-01'
), afterwards AS (
    SELECT *, false AS erased FROM customer_versions SEMI JOIN active USING (customer_id)
    UNION ALL
    SELECT * REPLACE (NULL AS first_name, NULL AS last_name, NULL AS phone, 'erased@erased.example' AS email), true
    FROM customer_versions ANTI JOIN active USING (customer_id)
)
SELECT
    customer_id, version, erased, first_name, last_name, email, phone, city, customer_segment,
    effective_from, effective_to, is_current,
    upper(sha256(concat(first_name, '|', last_name, '|', email, '|', city, '|', customer_segment))) AS record_hash
FROM afterwards

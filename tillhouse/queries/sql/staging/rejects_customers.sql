WITH found AS (
    SELECT
        batch_id,
        'NULL_ID_' || sha256(to_json(struct_pack(
            city, country, customer_id, customer_segment, email, first_name, last_name, phone,
            registration_date := nullif(written.registration_date, ''), updated_at := nullif(written.updated_at, '')
        ))::VARCHAR) AS record_key,
        'customer_id is NULL' AS rejection_reason,
        to_json(struct_pack(customer_id, first_name, last_name, email)) AS payload
    FROM typed_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT batch_id, customer_id, 'invalid email format', to_json(struct_pack(customer_id, email))
    FROM typed_customers WHERE customer_id IS NOT NULL AND NOT has_valid_email
)
SELECT batch_id, 'RAW.CUSTOMERS' AS source_table, record_key, rejection_reason, payload::VARCHAR AS record_payload
FROM found

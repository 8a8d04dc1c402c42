-- Every raw customer row: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['customer_id', 'first_name', 'last_name', 'email', 'phone', 'city', 'country']), ''),
    if(regexp_full_match(registration_date, '(19|[2-9]\d)\d\d-\d\d-\d\d'), try_cast(registration_date AS DATE), NULL)
        AS registration_date,
    nullif(customer_segment, '') AS customer_segment,
    if(
        regexp_full_match(updated_at, '(19|[2-9]\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
        try_cast(updated_at AS TIMESTAMP),
        NULL
    ) AS updated_at,
    batch_id,
    ingestion_timestamp,
    regexp_full_match(coalesce(email, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS has_valid_email,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_customers r

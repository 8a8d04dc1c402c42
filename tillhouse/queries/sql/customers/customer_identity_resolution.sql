WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(email) AS contact FROM typed_customers WHERE has_valid_email
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM typed_customers WHERE length(digits) >= 7
), hubs AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE customer_id IS NOT NULL
), links (one, other) AS (
    SELECT customer_id, hub FROM hubs UNION SELECT hub, customer_id FROM hubs
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM typed_customers ANTI JOIN links ON one = customer_id AND other < one
    WHERE customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS account_count
FROM reached
GROUP BY customer_id

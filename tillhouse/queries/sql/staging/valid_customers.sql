SELECT * EXCLUDE has_valid_email FROM typed_customers WHERE customer_id IS NOT NULL AND has_valid_email

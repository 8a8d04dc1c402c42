WITH found (batch_id, record_key, rejection_reason, payload) AS (
    SELECT
        batch_id, return_id, 'return_quantity is <= 0',
        to_json(struct_pack(return_id, return_quantity := written.return_quantity))
    FROM typed_returns WHERE return_quantity <= 0
    UNION ALL
    SELECT
        batch_id, return_id, 'refund_amount is negative',
        to_json(struct_pack(return_id, refund_amount := written.refund_amount))
    FROM typed_returns WHERE refund_amount < 0
    UNION ALL
    SELECT
        batch_id, return_id, 'order_item_id not found in ORDER_ITEMS_CLEAN',
        to_json(struct_pack(return_id, order_item_id))
    FROM typed_returns ANTI JOIN valid_order_items USING (order_item_id)
)
SELECT batch_id, 'RAW.RETURNS' AS source_table, record_key, rejection_reason, payload::VARCHAR AS record_payload
FROM found

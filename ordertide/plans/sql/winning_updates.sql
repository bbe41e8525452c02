-- Shared step: the update that counts for each changed line.
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC, update_id DESC) = 1

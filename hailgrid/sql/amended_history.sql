-- The trip history after the latest delivery of each key has replaced that key's rows.
WITH latest AS (
    SELECT * EXCLUDE (delivery_id, received_at, delay, on_time)
    FROM deliveries
    WHERE trip_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trip_key ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)
SELECT *, 'kept' AS change FROM history ANTI JOIN latest USING (trip_key)
UNION ALL
SELECT *, 'updated' FROM latest SEMI JOIN history USING (trip_key)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN history USING (trip_key)

WITH winners AS (
    SELECT * FROM final_target
    WHERE stock_id IS NOT NULL AND event_ts IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, event_ts
        ORDER BY event_ts DESC, record_id DESC, ingest_ts DESC, op DESC, depot DESC, quantity DESC, amount DESC
    ) = 1
), periods AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY stock_id ORDER BY event_ts) AS valid_to FROM winners
)
SELECT stock_id, event_ts AS valid_from, valid_to, valid_to IS NULL AS is_current, depot, quantity, amount
FROM periods WHERE op != 'D'

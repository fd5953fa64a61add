WITH winners AS (
    SELECT * FROM source_records
    WHERE stock_id IS NOT NULL AND event_ts IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY stock_id
        ORDER BY event_ts DESC, record_id DESC, ingest_ts DESC, op DESC, depot DESC, quantity DESC, amount DESC
    ) = 1
)
SELECT stock_id, depot, quantity, amount, event_ts FROM winners WHERE op != 'D'

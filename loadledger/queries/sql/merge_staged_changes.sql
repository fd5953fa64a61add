WITH winners AS (
    SELECT * FROM staging_target
    WHERE stock_id IS NOT NULL AND event_ts IS NOT NULL AND op IN ('I', 'U', 'D')
        AND processed_flag IS DISTINCT FROM 'Y'
    QUALIFY row_number() OVER (
        PARTITION BY stock_id
        ORDER BY event_ts DESC, record_id DESC, ingest_ts DESC, op DESC, depot DESC, quantity DESC, amount DESC
    ) = 1
), applied AS (
    SELECT * FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM stock_current c WHERE c.stock_id = w.stock_id AND c.event_ts > w.event_ts)
)
SELECT * FROM stock_current ANTI JOIN applied USING (stock_id)
UNION ALL
SELECT stock_id, depot, quantity, amount, event_ts FROM applied WHERE op != 'D'

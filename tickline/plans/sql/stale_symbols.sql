-- uses: silver
WITH last AS (
    SELECT symbol, last(trade_ts ORDER BY trade_time_ms, cross_sequence, trade_id) AS last_trade_ts,
           last(price ORDER BY trade_time_ms, cross_sequence, trade_id) AS last_price
    FROM silver WHERE symbol IS NOT NULL AND trade_ts <= TIMESTAMP '2025-03-31 00:00:00'
    GROUP BY symbol
)
SELECT symbol, last_trade_ts, last_price,
       (epoch_us(TIMESTAMP '2025-03-31 00:00:00') - epoch_us(last_trade_ts)) / 1e6 AS age_seconds
FROM last WHERE last_trade_ts < TIMESTAMP '2025-03-30 23:55:00'

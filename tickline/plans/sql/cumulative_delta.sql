-- uses: candles
WITH h AS (
    SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h, sum(buy_volume) - sum(sell_volume) AS net_delta
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND CAST(window_start AS DATE) >= DATE '2025-03-24'
    GROUP BY ALL
)
SELECT symbol, ts_1h, net_delta,
       sum(net_delta) OVER (PARTITION BY symbol ORDER BY ts_1h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_delta
FROM h

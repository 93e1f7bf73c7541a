-- uses: candles
WITH bars AS (
    SELECT symbol, time_bucket(INTERVAL '5 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_5m,
           first(open_price ORDER BY window_start) AS bar_open, last(close_price ORDER BY window_start) AS bar_close,
           sum(volume) AS bar_volume
    FROM candles
    WHERE volume > 0 AND trade_count > 0
      AND time_bucket(INTERVAL '5 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-30 00:00:00'
    GROUP BY 1, 2
), g AS (
    SELECT b.symbol, w.label, w.minutes, w.position, min(bar_open) AS open_price, max(bar_close) AS current_price,
           sum(bar_volume) AS volume
    FROM bars b JOIN trailing_windows w ON b.ts_5m >= TIMESTAMP '2025-03-31 00:00:00' - to_minutes(CAST(w.minutes AS BIGINT))
    GROUP BY ALL
)
SELECT symbol, label, minutes, position, open_price, current_price,
       (current_price - open_price) / nullif(open_price, 0) * 100 AS change_pct, volume,
       CASE WHEN current_price > open_price * 1.001 THEN 'Up' WHEN current_price < open_price * 0.999 THEN 'Down'
            ELSE 'Stable' END AS result
FROM g ORDER BY position, symbol NULLS FIRST

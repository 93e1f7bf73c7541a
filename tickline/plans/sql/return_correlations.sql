-- uses: candles
WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS hour,
           last(close_price ORDER BY window_start) AS price
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND symbol IS NOT NULL
      AND window_start >= TIMESTAMP '2025-03-01 00:00:00' AND window_start < TIMESTAMP '2025-03-31 00:00:00'
    GROUP BY ALL
), hours AS (
    SELECT symbol, unnest(generate_series(min(hour), TIMESTAMP '2025-03-30 23:00:00', INTERVAL 1 HOUR)) AS hour
    FROM closes GROUP BY symbol
), prices AS (
    SELECT h.symbol, h.hour, c.price FROM hours h ASOF JOIN closes c ON h.symbol = c.symbol AND h.hour >= c.hour
), returns AS (
    SELECT symbol, hour, price / lag(price) OVER (PARTITION BY symbol ORDER BY hour) - 1 AS ret FROM prices
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(*) AS BIGINT) AS hours,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2

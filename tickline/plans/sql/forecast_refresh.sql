-- uses: candles
WITH train AS (
    SELECT symbol, window_start, close_price AS y,
           (epoch_us(window_start) - epoch_us(TIMESTAMP '2025-03-31 00:00:00')) / 60000000.0 AS x
    FROM candles
    WHERE symbol IS NOT NULL AND window_start >= TIMESTAMP '2025-03-17 00:00:00'
      AND window_start < TIMESTAMP '2025-03-31 00:00:00'
), fit AS (
    SELECT symbol, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
           regr_sxy(y, x) AS sxy, max(window_start) AS last_t
    FROM train GROUP BY symbol HAVING count(*) >= 3
), grid AS (
    SELECT symbol, n, xbar, sxx, sxy / sxx AS b, ybar - (sxy / sxx) * xbar AS a,
           sqrt(greatest(0, syy - sxy * sxy / sxx) / (n - 2)) AS s,
           unnest(generate_series(last_t + INTERVAL 1 MINUTE, TIMESTAMP '2025-03-31 02:00:00', INTERVAL 1 MINUTE)) AS ds
    FROM fit WHERE sxx > 0
), pts AS (
    SELECT *, (epoch_us(ds) - epoch_us(TIMESTAMP '2025-03-31 00:00:00')) / 60000000.0 AS xd FROM grid
)
SELECT ds, symbol, a + b * xd AS y_forecast,
       a + b * xd - 1.959964 * s * sqrt(1 + 1.0 / n + (xd - xbar) * (xd - xbar) / sxx) AS y_lower,
       a + b * xd + 1.959964 * s * sqrt(1 + 1.0 / n + (xd - xbar) * (xd - xbar) / sxx) AS y_upper
FROM pts

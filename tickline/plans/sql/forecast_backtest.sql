-- uses: candles
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-17', TIMESTAMP '2025-03-30', INTERVAL 1 DAY)) AS as_of
), train AS (
    SELECT as_of, symbol, window_start, close_price AS y, (epoch_us(window_start) - epoch_us(as_of)) / 60000000.0 AS x
    FROM runs JOIN candles ON window_start >= as_of - INTERVAL 14 DAY AND window_start < as_of
    WHERE symbol IS NOT NULL
), fit AS (
    SELECT as_of, symbol, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
           regr_sxy(y, x) AS sxy, max(window_start) AS last_t
    FROM train GROUP BY ALL HAVING count(*) >= 3
), pairs AS (
    SELECT as_of, symbol, close_price, ybar + sxy / sxx * (xd - xbar) AS yhat,
           1.959964 * sqrt(greatest(0, syy - sxy * sxy / sxx) / (n - 2))
                    * sqrt(1 + 1.0 / n + (xd - xbar) * (xd - xbar) / sxx) AS half
    FROM (SELECT f.*, close_price, (epoch_us(window_start) - epoch_us(as_of)) / 60000000.0 AS xd
          FROM fit f JOIN candles c ON c.symbol = f.symbol AND window_start > last_t
                                    AND window_start <= as_of + INTERVAL 2 HOUR
          WHERE sxx > 0) p
)
SELECT as_of, symbol, count(*) AS points, avg(abs(close_price - yhat)) AS mae,
       sqrt(avg((close_price - yhat) * (close_price - yhat))) AS rmse,
       avg(abs(close_price - yhat) / close_price) * 100 AS mape_pct,
       avg(CASE WHEN close_price >= yhat - half - 1e-9 * abs(yhat - half)
                 AND close_price <= yhat + half + 1e-9 * abs(yhat + half) THEN 100.0 ELSE 0.0 END) AS coverage_pct
FROM pairs GROUP BY as_of, symbol

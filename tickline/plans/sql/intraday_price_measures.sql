-- uses: candles
SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
       first(open_price ORDER BY window_start) AS open,
       max(high_price) AS high,
       min(low_price) AS low,
       last(close_price ORDER BY window_start) AS close,
       avg((high_price + low_price) / 2) AS mid_price,
       (sum(notional_usd)) / nullif(sum(volume), 0) AS vwap,
       max(high_price) - min(low_price) AS range_abs,
       (max(high_price) - min(low_price)) / nullif(min(low_price), 0) * 100 AS range_pct,
       (last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif(first(open_price ORDER BY window_start), 0) * 100 AS return_pct,
       stddev_samp(close_price) AS close_stddev,
       stddev_samp(close_price) / nullif(avg(close_price), 0) * 100 AS close_cv_pct
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL

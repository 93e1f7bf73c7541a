-- uses: candles
SELECT symbol, time_bucket(INTERVAL '4 hours', window_start, TIMESTAMP '1970-01-01') AS ts_4h,
       first(open_price ORDER BY window_start) AS open,
       max(high_price) AS high,
       min(low_price) AS low,
       last(close_price ORDER BY window_start) AS close,
       abs(last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif((max(high_price) - min(low_price)), 0) * 100 AS body_pct,
       (max(high_price) - greatest(last(close_price ORDER BY window_start), first(open_price ORDER BY window_start))) / nullif((max(high_price) - min(low_price)), 0) * 100 AS upper_wick_pct,
       (least(last(close_price ORDER BY window_start), first(open_price ORDER BY window_start)) - min(low_price)) / nullif((max(high_price) - min(low_price)), 0) * 100 AS lower_wick_pct,
       abs(last(close_price ORDER BY window_start) - first(open_price ORDER BY window_start)) / nullif((max(high_price) - min(low_price)), 0) AS price_efficiency,
       CASE WHEN last(close_price ORDER BY window_start) > first(open_price ORDER BY window_start) THEN 'Bullish' WHEN last(close_price ORDER BY window_start) < first(open_price ORDER BY window_start) THEN 'Bearish' ELSE 'Doji' END AS candle_type,
       (last(close_price ORDER BY window_start) - (sum(notional_usd)) / nullif(sum(volume), 0)) / nullif((sum(notional_usd)) / nullif(sum(volume), 0), 0) * 100 AS vwap_distance_pct
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL

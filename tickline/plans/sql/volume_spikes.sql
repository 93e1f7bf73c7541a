-- uses: candles
WITH b AS (
    SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts_15m, sum(notional_usd) AS volume_quote
    FROM candles WHERE volume > 0 AND trade_count > 0 GROUP BY ALL
), w AS (
    SELECT *,
           avg(volume_quote) OVER (PARTITION BY symbol ORDER BY ts_15m
               RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS baseline,
           count(*) OVER (PARTITION BY symbol ORDER BY ts_15m
               RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_buckets
    FROM b
)
SELECT symbol, ts_15m, volume_quote, baseline, CAST(prior_buckets AS BIGINT) AS prior_buckets,
       volume_quote / nullif(baseline, 0) AS ratio
FROM w WHERE prior_buckets >= 1 AND volume_quote > 2 * baseline

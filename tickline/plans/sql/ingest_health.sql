WITH b AS (
    SELECT *, make_timestamp((ingested_at // 60000) * 60000000) AS window_start FROM bronze_trades
), w AS (
    SELECT window_start, count(*) AS n,
           last(ingested_at - trade_time ORDER BY ingested_at, cross_sequence, trade_id NULLS FIRST,
                ingested_at - trade_time) AS last_lag_ms,
           last(trade_id ORDER BY ingested_at, cross_sequence, trade_id NULLS FIRST,
                ingested_at - trade_time) AS last_trade_id
    FROM b GROUP BY window_start
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, CAST(n AS BIGINT) AS rows,
       CAST(sum(n) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows,
       n / 60.0 AS rate_per_sec, last_lag_ms, last_trade_id
FROM w

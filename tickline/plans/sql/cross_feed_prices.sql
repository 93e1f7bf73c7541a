-- uses: silver
WITH shown AS (
    SELECT symbol, trade_time_ms, last(price ORDER BY cross_sequence, trade_id) AS prevailing
    FROM silver WHERE symbol IS NOT NULL GROUP BY symbol, trade_time_ms
), second AS (
    SELECT symbol, price, trade_time FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY trade_time DESC, ingested_at, symbol DESC NULLS LAST,
                                     CAST(price AS DOUBLE) DESC NULLS LAST, CAST(quantity AS DOUBLE) DESC NULLS LAST,
                                     is_buyer_maker NULLS LAST) AS version
        FROM alt_feed_trades)
    WHERE version = 1 AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
      AND CAST(price AS DOUBLE) > 0 AND CAST(quantity AS DOUBLE) > 0
      AND NOT isnan(CAST(price AS DOUBLE)) AND NOT isnan(CAST(quantity AS DOUBLE))
), matched AS (
    SELECT s.symbol, trade_time, CAST(price AS DOUBLE) AS price,
           CASE WHEN trade_time - trade_time_ms <= 300000 THEN prevailing END AS prevailing
    FROM second s ASOF LEFT JOIN shown ON s.symbol = shown.symbol AND s.trade_time >= shown.trade_time_ms
)
SELECT symbol, CAST(make_timestamp(trade_time * 1000) AS DATE) AS date, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(prevailing) AS BIGINT) AS matched_trades, avg((price - prevailing) / prevailing * 100) AS mean_gap_pct,
       max(abs((price - prevailing) / prevailing * 100)) AS max_abs_gap_pct
FROM matched GROUP BY ALL

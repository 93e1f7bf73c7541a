-- uses: candles
SELECT symbol, CAST(window_start AS DATE) AS date, CAST(count(*) AS BIGINT) AS candles,
       quantile_cont(close_price, 0.1) AS p10_close,
       quantile_cont(close_price, 0.5) AS median_close,
       quantile_cont(close_price, 0.9) AS p90_close
FROM candles
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL

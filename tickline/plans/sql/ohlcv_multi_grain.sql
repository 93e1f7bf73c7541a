-- uses: candles
SELECT g.grain_minutes, symbol,
       make_timestamp((epoch_us(window_start) // (CAST(g.grain_minutes AS BIGINT) * 60000000)) * (CAST(g.grain_minutes AS BIGINT) * 60000000)) AS bucket_start,
       first(open_price ORDER BY window_start) AS open, max(high_price) AS high, min(low_price) AS low, last(close_price ORDER BY window_start) AS close,
       sum(volume) AS volume_base, sum(notional_usd) AS volume_quote, CAST(sum(trade_count) AS BIGINT) AS trades
FROM candles, (SELECT CAST(unnest([5, 10, 15, 20, 30, 60, 240]) AS INTEGER) AS grain_minutes) g
WHERE volume > 0 AND trade_count > 0
GROUP BY ALL

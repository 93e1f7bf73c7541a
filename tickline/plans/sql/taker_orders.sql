-- uses: silver
SELECT symbol, side, trade_ts, CAST(count(*) AS BIGINT) AS fills, sum(quantity) AS quantity, sum(notional_usd) AS notional_usd,
       sum(notional_usd) / sum(quantity) AS avg_price,
       first(price ORDER BY cross_sequence, trade_id) AS first_price, last(price ORDER BY cross_sequence, trade_id) AS last_price,
       (last(price ORDER BY cross_sequence, trade_id) - first(price ORDER BY cross_sequence, trade_id))
           / first(price ORDER BY cross_sequence, trade_id) * 100 AS price_change_pct,
       CAST(count(*) FILTER (WHERE is_block_trade) AS BIGINT) AS block_fills
FROM silver GROUP BY symbol, side, trade_ts

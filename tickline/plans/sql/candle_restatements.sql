WITH ranked AS (
    SELECT trade_id, symbol, price, quantity, price * quantity AS notional_usd, upper(taker_side) AS side, trade_time,
           ingested_at, cross_sequence, is_block_trade, (trade_time // 60000) * 60000 AS minute_ms,
           ((trade_time // 60000 * 60000 + 60000 + 299999) // 300000) * 300000 AS published_ms,
           row_number() OVER (PARTITION BY trade_id
                              ORDER BY trade_time DESC, ingested_at ASC, cross_sequence ASC,
                                   symbol DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
                                   upper(taker_side) DESC NULLS LAST, is_block_trade DESC NULLS LAST) AS rn
    FROM bronze_trades WHERE trade_id IS NOT NULL
), forms AS (
    SELECT 'published' AS form, * FROM ranked v
    WHERE ingested_at < published_ms
      AND NOT EXISTS (SELECT 1 FROM ranked b WHERE b.trade_id = v.trade_id AND b.rn < v.rn AND b.ingested_at < v.published_ms)
    UNION ALL SELECT 'final' AS form, * FROM ranked WHERE rn = 1
), bars AS (
    SELECT form, make_timestamp(minute_ms * 1000) AS window_start, symbol,
           first(price ORDER BY trade_time, cross_sequence, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY trade_time, cross_sequence, trade_id) AS close_price,
           sum(notional_usd) / sum(quantity) AS vwap, sum(quantity) AS volume, sum(notional_usd) AS notional_usd,
           CAST(count(*) AS BIGINT) AS trade_count, sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS buy_volume,
           sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) AS sell_volume,
           count(*) FILTER (WHERE is_block_trade) AS block_trade_count
    FROM forms
    WHERE price > 0 AND lower(CAST(price AS VARCHAR)) <> 'nan' AND quantity > 0 AND lower(CAST(quantity AS VARCHAR)) <> 'nan' AND side IN ('BUY', 'SELL')
    GROUP BY ALL
), both_forms AS (
    SELECT coalesce(p.window_start, f.window_start) AS window_start, coalesce(p.symbol, f.symbol) AS symbol,
           CASE WHEN p.form IS NULL THEN 'added' WHEN f.form IS NULL THEN 'removed'
                WHEN greatest(abs(p.open_price / f.open_price - 1), abs(p.high_price / f.high_price - 1), abs(p.low_price / f.low_price - 1),
                              abs(p.close_price / f.close_price - 1), abs(p.vwap / f.vwap - 1), abs(p.volume / f.volume - 1),
                              abs(p.notional_usd / f.notional_usd - 1)) > 1e-9
                     OR abs(p.buy_volume - f.buy_volume) > 1e-9 * greatest(p.buy_volume, f.buy_volume)
                     OR abs(p.sell_volume - f.sell_volume) > 1e-9 * greatest(p.sell_volume, f.sell_volume)
                     OR p.trade_count <> f.trade_count OR p.block_trade_count <> f.block_trade_count THEN 'changed' END AS kind,
           p.close_price AS published_close, f.close_price AS final_close, p.volume AS published_volume, f.volume AS final_volume,
           p.trade_count AS published_trades, f.trade_count AS final_trades
    FROM (FROM bars WHERE form = 'published') p FULL JOIN (FROM bars WHERE form = 'final') f
         ON p.window_start = f.window_start AND p.symbol IS NOT DISTINCT FROM f.symbol
)
SELECT window_start, symbol, kind, published_close, final_close, published_volume, final_volume, published_trades, final_trades
FROM both_forms WHERE kind IS NOT NULL

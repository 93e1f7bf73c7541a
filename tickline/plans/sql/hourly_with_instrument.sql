-- uses: candles
WITH latest AS (
    SELECT symbol,
           last(op ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS op,
           last(status ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS status,
           last(tick_size ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS tick_size,
           last(lot_size ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS lot_size,
           last(min_notional ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS min_notional,
           last(base_coin ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS base_coin,
           last(quote_coin ORDER BY changed_at, landed_at, status NULLS FIRST, tick_size NULLS FIRST, lot_size NULLS FIRST, min_notional NULLS FIRST, base_coin NULLS FIRST, quote_coin NULLS FIRST) AS quote_coin,
           make_timestamp(epoch_us(max(changed_at))) AS changed_at
    FROM (SELECT DISTINCT * FROM instrument_changes) c
    GROUP BY symbol
), h AS (
    SELECT symbol, time_bucket(INTERVAL '1 hour', window_start, TIMESTAMP '1970-01-01') AS ts_1h,
           last(close_price ORDER BY window_start) AS close, sum(notional_usd) AS volume_quote
    FROM candles WHERE volume > 0 AND trade_count > 0 GROUP BY 1, 2
)
SELECT h.symbol, h.ts_1h, h.close, h.volume_quote, l.status, l.tick_size, l.lot_size
FROM h JOIN latest l ON h.symbol = l.symbol AND l.op = 'UPSERT'

SELECT trade_id, symbol, price, quantity, notional_usd, side, trade_time_ms, trade_ts,
       ingested_at_ms, ingested_ts, cross_sequence, is_block_trade
FROM (
    SELECT CAST(trade_id AS VARCHAR) AS trade_id, symbol, price, quantity,
           price * quantity AS notional_usd, upper(taker_side) AS side,
           trade_time AS trade_time_ms, make_timestamp(trade_time * 1000) AS trade_ts,
           ingested_at AS ingested_at_ms, make_timestamp(ingested_at * 1000) AS ingested_ts,
           cross_sequence, is_block_trade,
           row_number() OVER (PARTITION BY trade_id
                              ORDER BY trade_time DESC, ingested_at ASC, cross_sequence ASC,
                                   symbol DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
                                   upper(taker_side) DESC NULLS LAST, is_block_trade DESC NULLS LAST) AS rn
    FROM bronze_trades
) latest
WHERE rn = 1
  AND coalesce(price > 0 AND lower(CAST(price AS VARCHAR)) NOT LIKE '%nan%', false)
  AND coalesce(quantity > 0 AND lower(CAST(quantity AS VARCHAR)) NOT LIKE '%nan%', false)
  AND coalesce(side IN ('BUY', 'SELL'), false)
  AND trade_id IS NOT NULL

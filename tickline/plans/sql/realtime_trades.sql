-- uses: silver
SELECT trade_id, symbol, price, quantity, side, is_block_trade, cross_sequence, trade_time_ms,
       ingested_at_ms, trade_ts, ingested_ts, notional_usd, ingested_at_ms - trade_time_ms AS lag_ms
FROM silver

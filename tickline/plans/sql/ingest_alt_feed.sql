SELECT CAST(trade_id AS VARCHAR) AS trade_id, symbol,
       CAST(price AS DOUBLE) AS price, CAST(quantity AS DOUBLE) AS quantity,
       CASE WHEN is_buyer_maker THEN 'SELL' WHEN NOT is_buyer_maker THEN 'BUY' END AS taker_side,
       trade_time, trade_id AS cross_sequence, false AS is_block_trade, ingested_at
FROM alt_feed_trades

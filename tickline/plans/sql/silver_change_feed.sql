WITH versions AS (
    SELECT *, upper(taker_side) AS side FROM bronze_trades WHERE trade_id IS NOT NULL
), arrivals AS (
    SELECT DISTINCT trade_id, ingested_at AS arrived FROM versions
), latest AS (
    SELECT a.arrived, v.* FROM arrivals a JOIN versions v ON v.trade_id = a.trade_id AND v.ingested_at <= a.arrived
    QUALIFY row_number() OVER (PARTITION BY a.trade_id, a.arrived
                               ORDER BY trade_time DESC, ingested_at ASC, cross_sequence ASC, symbol DESC NULLS LAST, price DESC NULLS LAST,
                                        quantity DESC NULLS LAST, side DESC NULLS LAST, is_block_trade DESC NULLS LAST) = 1
), states AS (
    SELECT trade_id, arrived,
           CASE WHEN price > 0 AND lower(CAST(price AS VARCHAR)) <> 'nan' AND quantity > 0 AND lower(CAST(quantity AS VARCHAR)) <> 'nan' AND side IN ('BUY', 'SELL')
                THEN {'symbol': symbol, 'price': price, 'quantity': quantity, 'notional_usd': price * quantity, 'side': side,
                      'trade_ts': make_timestamp(trade_time * 1000), 'cross_sequence': cross_sequence, 'is_block_trade': is_block_trade} END AS new
    FROM latest
), steps AS (
    SELECT *, lag(new) OVER (PARTITION BY trade_id ORDER BY arrived) AS old FROM states
)
SELECT CAST(trade_id AS VARCHAR) AS trade_id, make_timestamp(arrived * 1000) AS changed_at,
       CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
       unnest(coalesce(new, old))
FROM steps WHERE old IS DISTINCT FROM new

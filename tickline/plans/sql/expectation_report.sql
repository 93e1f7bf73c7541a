WITH latest AS (
    SELECT * FROM (
        SELECT trade_id, price, quantity, upper(taker_side) AS side, trade_time, ingested_at,
               row_number() OVER (PARTITION BY trade_id
                                  ORDER BY trade_time DESC, ingested_at ASC, cross_sequence ASC,
                                   symbol DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
                                   upper(taker_side) DESC NULLS LAST, is_block_trade DESC NULLS LAST) AS rn
        FROM bronze_trades) v
    WHERE rn = 1
), flags AS (
    SELECT coalesce(price > 0 AND lower(CAST(price AS VARCHAR)) NOT LIKE '%nan%', false) AS valid_price,
           coalesce(quantity > 0 AND lower(CAST(quantity AS VARCHAR)) NOT LIKE '%nan%', false) AS valid_quantity,
           coalesce(side IN ('BUY', 'SELL'), false) AS valid_side,
           trade_id IS NOT NULL AS not_null_trade_id,
           coalesce(trade_time <= ingested_at, false) AS event_before_or_eq_ingested
    FROM latest
)
SELECT 'valid_price' AS rule, 'drop' AS action,
       CAST(count(*) FILTER (WHERE valid_price) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT valid_price) AS BIGINT) AS failed FROM flags
UNION ALL
SELECT 'valid_quantity', 'drop', CAST(count(*) FILTER (WHERE valid_quantity) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT valid_quantity) AS BIGINT) FROM flags
UNION ALL
SELECT 'valid_side', 'drop', CAST(count(*) FILTER (WHERE valid_side) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT valid_side) AS BIGINT) FROM flags
UNION ALL
SELECT 'not_null_trade_id', 'drop', CAST(count(*) FILTER (WHERE not_null_trade_id) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT not_null_trade_id) AS BIGINT) FROM flags
UNION ALL
SELECT 'event_before_or_eq_ingested', 'warn', CAST(count(*) FILTER (WHERE event_before_or_eq_ingested) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT event_before_or_eq_ingested) AS BIGINT) FROM flags

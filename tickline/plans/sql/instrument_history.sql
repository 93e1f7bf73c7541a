WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY symbol, changed_at
                   ORDER BY landed_at DESC, op DESC NULLS LAST, status DESC NULLS LAST, tick_size DESC NULLS LAST,
                            lot_size DESC NULLS LAST, min_notional DESC NULLS LAST, base_coin DESC NULLS LAST,
                            quote_coin DESC NULLS LAST) AS rn
        FROM instrument_changes) x
    WHERE rn = 1
), m AS (
    SELECT *, op = 'DELETE' AS del,
           lag(op = 'DELETE') OVER w AS prev_del,
           lag(status) OVER w AS prev_status,
           lag(tick_size) OVER w AS prev_tick,
           lead(changed_at) OVER w AS next_at
    FROM r WINDOW w AS (PARTITION BY symbol ORDER BY changed_at)
), o AS (
    SELECT *, (NOT del) AND (prev_del IS NULL OR prev_del OR prev_status IS DISTINCT FROM status
                             OR prev_tick IS DISTINCT FROM tick_size) AS opens
    FROM m
), v AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
                  OVER (PARTITION BY symbol ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM o
)
SELECT symbol,
       last(status ORDER BY changed_at) AS status,
       last(tick_size ORDER BY changed_at) AS tick_size,
       last(lot_size ORDER BY changed_at) AS lot_size,
       last(min_notional ORDER BY changed_at) AS min_notional,
       last(base_coin ORDER BY changed_at) AS base_coin,
       last(quote_coin ORDER BY changed_at) AS quote_coin,
       make_timestamp(epoch_us(min(changed_at))) AS valid_from,
       make_timestamp(epoch_us(last(next_at ORDER BY changed_at))) AS valid_to
FROM v
WHERE NOT del AND version > 0
GROUP BY symbol, version

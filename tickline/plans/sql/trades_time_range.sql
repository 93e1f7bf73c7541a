-- uses: silver
SELECT * FROM silver
WHERE trade_ts >= TIMESTAMP '2025-03-20 00:00:00' AND trade_ts < TIMESTAMP '2025-03-21 00:00:00'

WITH frames AS (
    SELECT frame_id, received_at, payload FROM feed_frames
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND starts_with(json_extract_string(payload, '$.topic'), 'publicTrade.')
      AND json_type(payload, '$.data') = 'ARRAY'
), items AS (
    SELECT frame_id, received_at, unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS e
    FROM frames
)
SELECT json_extract_string(e, '$.i') AS trade_id,
       json_extract_string(e, '$.s') AS symbol,
       TRY_CAST(json_extract_string(e, '$.p') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(e, '$.v') AS DOUBLE) AS quantity,
       json_extract_string(e, '$.S') AS taker_side,
       TRY_CAST(json_extract_string(e, '$.T') AS BIGINT) AS trade_time,
       TRY_CAST(json_extract_string(e, '$.seq') AS BIGINT) AS cross_sequence,
       coalesce(TRY_CAST(json_extract_string(e, '$.BT') AS BOOLEAN), false) AS is_block_trade,
       epoch_ms(received_at) AS ingested_at
FROM items
WHERE json_type(e) = 'OBJECT'
  AND json_exists(e, '$.i') AND json_exists(e, '$.s') AND json_exists(e, '$.p') AND json_exists(e, '$.v')
  AND json_exists(e, '$.S') AND json_exists(e, '$.T') AND json_exists(e, '$.seq')
  AND TRY_CAST(json_extract_string(e, '$.p') AS DOUBLE) IS NOT NULL
  AND TRY_CAST(json_extract_string(e, '$.v') AS DOUBLE) IS NOT NULL
  AND TRY_CAST(json_extract_string(e, '$.T') AS BIGINT) IS NOT NULL
  AND TRY_CAST(json_extract_string(e, '$.seq') AS BIGINT) IS NOT NULL

-- uses: candles
WITH pairs AS (
    SELECT f.symbol, f.ds, c.close_price, f.y_forecast, f.y_lower, f.y_upper
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f JOIN candles c ON f.symbol = c.symbol AND f.ds = c.window_start
    WHERE f.y_forecast IS NOT NULL AND f.y_forecast > 0
)
SELECT symbol, ds, close_price, y_forecast, y_lower, y_upper,
       CASE WHEN close_price < y_lower THEN 'Below' ELSE 'Above' END AS breach
FROM pairs
WHERE y_lower IS NOT NULL AND y_upper IS NOT NULL AND (close_price < y_lower OR close_price > y_upper)

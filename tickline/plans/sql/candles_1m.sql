-- uses: candles
SELECT * FROM candles

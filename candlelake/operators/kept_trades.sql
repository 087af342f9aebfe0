-- Valid trades (price > 0), each (symbol, trade_id) once: the earliest
-- receipt; among copies received together, one with a quantity, then the
-- larger quantity, the higher price, the earlier trade time.
SELECT symbol, trade_id, price, qty, trade_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
                                 ORDER BY received_at, qty IS NULL, qty DESC, price DESC, trade_time) AS rn
    FROM trades
    WHERE price > 0
)
WHERE rn = 1

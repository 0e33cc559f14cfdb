WITH RECURSIVE fares AS (
    SELECT pickup_block AS origin, dropoff_block AS destination,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS fare
    FROM city_year
    WHERE paid AND pickup_block <> dropoff_block
    GROUP BY ALL
), best (cell, cost_cents, legs) USING KEY (cell) AS (
    (
        SELECT pickup_block, 0::BIGINT, 0 FROM city_year WHERE paid
        GROUP BY pickup_block ORDER BY count(*) DESC, pickup_block LIMIT 1
    )
    UNION ALL
    SELECT offer.*
    FROM (
        SELECT destination AS cell,
               cost_cents + (fare::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS cost_cents,
               legs + 1 AS legs
        FROM best JOIN fares ON origin = best.cell
    ) offer LEFT JOIN recurring.best known USING (cell)
    WHERE known.legs IS NULL OR (offer.cost_cents, offer.legs) < (known.cost_cents, known.legs)
    QUALIFY row_number() OVER (PARTITION BY offer.cell ORDER BY offer.cost_cents, offer.legs) = 1
)
SELECT * FROM best

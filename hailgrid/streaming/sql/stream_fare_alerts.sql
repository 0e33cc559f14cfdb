WITH records AS (
    SELECT at2, max(fare_amount) AS record_fare, count(*) AS history_count
    FROM placed_history
    WHERE paid AND in_city
    GROUP BY at2
)
SELECT delivery_id, trip_key, array_to_string(at2, ',') AS corridor,
       fare_amount, record_fare, history_count
FROM placed_deliveries JOIN records USING (at2)
WHERE paid AND in_city AND history_count >= 5 AND fare_amount > record_fare

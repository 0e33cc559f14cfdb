WITH cuts AS (
    SELECT year, ranking, min(measure) AS cut_measure FROM yearly_ranks WHERE rank <= 5 GROUP BY ALL
)
SELECT year, ranking, cut_measure,
       count(*) FILTER (measure = cut_measure) AS tied_places,
       (count(*) FILTER (measure = cut_measure AND rank <= 5))::INTEGER AS tied_ranked,
       max(measure) FILTER (measure < cut_measure) AS next_measure
FROM yearly_ranks JOIN cuts USING (year, ranking)
GROUP BY ALL

SELECT year, ranking, rank, place, measure FROM yearly_ranks WHERE rank <= 5

SELECT endpoint || '__' || location || chr(9) || count(*) AS line
FROM city_visits
GROUP BY endpoint, location

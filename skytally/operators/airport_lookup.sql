-- Airports with their country and continent.
SELECT iata, latitude, longitude, a.country, continent
FROM (SELECT *, nullif(airport['plugindata']['details']['position']['country']['name'], '') AS country FROM airports) a
LEFT JOIN countries c ON c.country = a.country

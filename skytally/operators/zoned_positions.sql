-- One row per position and zone that holds it.
SELECT p.*, z.zonename
FROM {{located_positions}} p
JOIN zones z
  ON latitude BETWEEN lat_min AND lat_max
 AND CASE WHEN lon_min > lon_max THEN longitude >= lon_min OR longitude <= lon_max
          ELSE longitude BETWEEN lon_min AND lon_max END

-- The distance between the enclosing statement's places lat1, lon1 and lat2, lon2.
CASE WHEN lat1 + lon1 + lat2 + lon2 IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, abs(
    pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)
)))) END

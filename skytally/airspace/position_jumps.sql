-- The points that are out of reach of the one before.
SELECT * RENAME (km AS jump_km) FROM {{track_legs}} WHERE km > 50 + 1300 * gap_seconds / 3600

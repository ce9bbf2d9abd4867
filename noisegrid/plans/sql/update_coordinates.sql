-- Positions from the coordinate list; other stations keep theirs.
SELECT s.station_id, s.name,
       CASE WHEN c.id IS NOT NULL THEN {'lon': c.lon, 'lat': c.lat, 'srid': 4326} ELSE s.geom END AS geom
FROM stations s LEFT JOIN station_coords c ON c.id = s.station_id

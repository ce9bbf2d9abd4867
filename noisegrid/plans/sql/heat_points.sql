-- One weight-1 point per placed station.
SELECT station_id, geom.lat AS lat, geom.lon AS lon, 1 AS weight FROM stations WHERE geom IS NOT NULL

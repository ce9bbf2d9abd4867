-- Station positions as longitude, latitude and SRID.
SELECT station_id, geom.lon AS lon, geom.lat AS lat, geom.srid AS srid FROM stations

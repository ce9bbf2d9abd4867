-- Plain mean position of the placed stations.
SELECT avg(geom.lat) AS lat, avg(geom.lon) AS lon FROM stations WHERE geom IS NOT NULL

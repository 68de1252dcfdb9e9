-- Connected sets of polluted station-days. Each day keeps taking the lowest label among the days it is linked to.
-- uses: archive_days, station_distances
WITH RECURSIVE polluted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY obs_date, station_id) AS node FROM archive_days WHERE pm2_5_mean > 50
), links AS MATERIALIZED (
    SELECT here.node, there.node AS linked
    FROM (SELECT *, unnest([obs_date - 1, obs_date + 1]) AS next_to FROM polluted) AS here
    JOIN polluted AS there ON there.station_id = here.station_id AND there.obs_date = next_to
    UNION ALL
    SELECT here.node, there.node
    FROM polluted AS here
    JOIN station_distances ON station_distances.station_id = here.station_id AND km <= 10
    JOIN polluted AS there ON there.station_id = neighbour_id AND there.obs_date = here.obs_date
), labels(node, event) USING KEY (node) AS (
    SELECT node, node FROM polluted
    UNION ALL
    SELECT linked, min(changed.event)
    FROM labels AS changed JOIN links USING (node) JOIN recurring.labels AS known ON known.node = linked
    WHERE changed.event < known.event
    GROUP BY linked
)
SELECT
    min(obs_date) AS start_date,
    arg_min(station_id, node) AS first_station,
    max(obs_date) AS end_date,
    count(DISTINCT station_id) AS station_count,
    count(*) AS station_days,
    max(pm2_5_mean) AS peak
FROM polluted JOIN labels USING (node)
GROUP BY event

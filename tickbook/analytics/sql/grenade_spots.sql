-- Connected areas of cells that are dense with smokes.
WITH RECURSIVE dense AS (
    SELECT coalesce(h.map_name, 'unknown') AS map_name, floor(x / 64)::INT AS cx, floor(y / 64)::INT AS cy,
           count(*) AS thrown, sum(x) AS sum_x, sum(y) AS sum_y
    FROM grenade_events LEFT JOIN parse_header h USING (match_id)
    WHERE event_name = 'smokegrenade_detonate' AND x BETWEEN -100000 AND 100000 AND y BETWEEN -100000 AND 100000
    GROUP BY 1, 2, 3
    QUALIFY thrown >= 3 AND thrown * 1000 >= sum(thrown) OVER (PARTITION BY coalesce(h.map_name, 'unknown'))
), reached AS (
    SELECT map_name, cx, cy, [cx, cy] AS origin FROM dense
    UNION
    SELECT d.map_name, d.cx, d.cy, r.origin
    FROM reached r JOIN dense d ON d.map_name = r.map_name AND abs(d.cx - r.cx) <= 1 AND abs(d.cy - r.cy) <= 1
)
SELECT map_name, lowest[1] AS cell_x, lowest[2] AS cell_y, count(*) AS cells, sum(thrown)::BIGINT AS smokes,
       sum(sum_x) / smokes AS centre_x, sum(sum_y) / smokes AS centre_y
FROM dense JOIN (SELECT map_name, cx, cy, min(origin) AS lowest FROM reached GROUP BY ALL) USING (map_name, cx, cy)
GROUP BY map_name, lowest

-- Landings per map, grenade and cell.
SELECT *, grenades / sum(grenades) OVER (PARTITION BY map_name, event_name) AS share
FROM (
    SELECT coalesce(h.map_name, 'unknown') AS map_name, event_name,
           floor(x / 256)::INT AS cell_x, floor(y / 256)::INT AS cell_y,
           count(*) AS grenades, count(DISTINCT match_id) AS matches
    FROM grenade_events LEFT JOIN parse_header h USING (match_id)
    WHERE x BETWEEN -100000 AND 100000 AND y BETWEEN -100000 AND 100000
      AND event_name IN ('flashbang_detonate', 'hegrenade_detonate', 'smokegrenade_detonate',
                         'inferno_startburn', 'decoy_started')
    GROUP BY 1, 2, 3, 4
)

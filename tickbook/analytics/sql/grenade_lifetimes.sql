-- Each start of a smoke, fire or decoy with the end that directly follows it.
WITH meanings (event_name, kind, is_end) AS (
    VALUES ('smokegrenade_detonate', 'smoke', false), ('smokegrenade_expired', 'smoke', true),
           ('inferno_startburn', 'fire', false), ('inferno_expire', 'fire', true),
           ('decoy_started', 'decoy', false), ('decoy_detonate', 'decoy', true)
), followed AS (
    SELECT *, CASE WHEN lead(is_end) OVER in_order THEN lead(tick) OVER in_order END AS end_tick
    FROM (SELECT DISTINCT match_id, kind, entityid, tick, is_end FROM grenade_events JOIN meanings USING (event_name))
    WINDOW in_order AS (PARTITION BY match_id, kind, entityid ORDER BY tick, is_end)
)
SELECT match_id, kind, entityid, tick AS start_tick, end_tick, (end_tick - tick) / 64 AS seconds
FROM followed
WHERE NOT is_end AND entityid IS NOT NULL

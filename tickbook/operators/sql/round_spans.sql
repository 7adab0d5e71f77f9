-- Each round covers the ticks above after_tick, up to and including end_tick.
SELECT *, coalesce(open_tick, -9223372036854775807) AS after_tick
FROM (
    SELECT e.match_id, e.tick AS end_tick, e.winner, b.tick AS open_tick
    FROM (SELECT match_id, tick, min(winner) AS winner FROM round_end GROUP BY ALL) e
    ASOF LEFT JOIN (
        SELECT match_id, tick FROM round_end
        UNION
        SELECT match_id, tick FROM round_markers WHERE event_name = 'round_freeze_end'
    ) b ON b.match_id = e.match_id AND b.tick < e.tick
)

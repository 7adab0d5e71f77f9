-- The three reports of each stored match.
-- uses: report_frames, scoreboard, damage_totals
WITH contents AS (
    SELECT match_id, 'scoreboard' AS report, to_json(list(
        struct_pack(steamid, name, user_id, kill_teammates, headshot_kills, kills, death, headshot_deaths, assist)
        ORDER BY steamid, user_id)) AS content
    FROM scoreboard GROUP BY match_id
    UNION ALL
    SELECT match_id, 'health_damage',
           to_json(list(struct_pack(attacker_steamid, tot_dmg_health) ORDER BY attacker_steamid))
    FROM damage_totals GROUP BY match_id
    UNION ALL
    SELECT match_id, 'armor_damage',
           to_json(list(struct_pack(attacker_steamid, tot_dmg_armor) ORDER BY attacker_steamid))
    FROM damage_totals GROUP BY match_id
)
SELECT match_id, report, score_first_half, score_second_half, match_map, match_date,
       coalesce(content::VARCHAR, '[]') AS data
FROM (SELECT *, unnest(['scoreboard', 'health_damage', 'armor_damage']) AS report FROM report_frames)
LEFT JOIN contents USING (match_id, report)

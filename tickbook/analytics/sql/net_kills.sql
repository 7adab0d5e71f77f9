-- Kills before and after the penalty.
-- uses: gross_kills, kill_summary
SELECT match_id, attacker_steamid AS steamid, g.gross_kills, kill_teammates AS team_kills, kills
FROM gross_kills g JOIN kill_summary USING (match_id, attacker_steamid)

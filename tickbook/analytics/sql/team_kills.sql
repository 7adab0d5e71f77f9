-- The attackers with a team kill.
-- uses: kill_summary
SELECT match_id, attacker_steamid, kill_teammates FROM kill_summary WHERE kill_teammates > 0

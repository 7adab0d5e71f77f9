-- Hits after the warm-up, with their damage capped and missing damage as 0.
-- uses: match_start_tick
SELECT h.*, least(coalesce(dmg_health, 0), 100) AS health, least(coalesce(dmg_armor, 0), 100) AS armor
FROM player_hurt h JOIN match_start_tick USING (match_id)
WHERE tick > start_tick

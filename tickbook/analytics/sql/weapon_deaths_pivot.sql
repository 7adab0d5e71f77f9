-- Victims by standard weapons.
-- uses: live_deaths
PIVOT (SELECT * FROM live_deaths WHERE player_steamid IS NOT NULL AND weapon IS NOT NULL)
ON weapon IN ('ak47', 'awp', 'carbine', 'glock', 'hegrenade', 'inferno', 'knife',
              'm4a1', 'pistol45', 'revolver', 'shotgun', 'smg9', 'taser', 'world')
USING count(*)
GROUP BY match_id, player_steamid

-- The side on each player's first roster row in a match.
SELECT match_id, steamid, starting_side AS side
FROM parse_players
QUALIFY row_number() OVER (PARTITION BY match_id, steamid ORDER BY user_id) = 1

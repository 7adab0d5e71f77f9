-- The roster with empty text as null.
SELECT * REPLACE (
    nullif(match_id, '') AS match_id, nullif(name, '') AS name, nullif(starting_side, '') AS starting_side,
    nullif(rank_name, '') AS rank_name, nullif(crosshair_code, '') AS crosshair_code
)
FROM parse_players

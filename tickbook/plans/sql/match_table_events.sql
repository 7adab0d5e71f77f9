-- The match table to which each event type goes.
SELECT table_name, unnest(coalesce(event_names, [table_name])) AS event_name
FROM (VALUES
    ('round_markers', ['announce_phase_end', 'begin_new_match', 'buytime_ended', 'cs_pre_restart',
                       'cs_round_final_beep', 'cs_round_start_beep', 'cs_win_panel_match',
                       'round_announce_last_round_half', 'round_announce_match_point', 'round_announce_match_start',
                       'round_announce_warmup', 'round_freeze_end', 'round_officially_ended', 'round_poststart',
                       'round_prestart', 'round_start', 'round_time_warning']),
    ('player_events', ['bomb_begindefuse', 'bomb_beginplant', 'bomb_defused', 'bomb_dropped', 'bomb_exploded',
                       'bomb_pickup', 'bomb_planted', 'player_connect_full', 'player_disconnect', 'player_team',
                       'round_mvp', 'weapon_reload', 'weapon_zoom']),
    ('grenade_events', ['decoy_detonate', 'decoy_started', 'flashbang_detonate', 'hegrenade_detonate',
                        'inferno_expire', 'inferno_startburn', 'smokegrenade_detonate', 'smokegrenade_expired']),
    ('parse_header', NULL), ('parse_players', NULL), ('player_death', NULL), ('player_hurt', NULL), ('round_end', NULL)
) AS routes(table_name, event_names)

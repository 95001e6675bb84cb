-- The finished trips whose label and ten features are finite.
FROM {{finished_trips}} WHERE label IS NOT NULL AND len([v FOR v IN x IF isfinite(v)]) = 10

-- uses: distinct_events
SELECT * EXCLUDE (event_time) FROM distinct_events

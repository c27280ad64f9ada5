WITH events AS ($valid_events)
$daily_rollup_of(events)

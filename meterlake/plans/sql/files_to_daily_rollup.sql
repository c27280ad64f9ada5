WITH loaded AS (SELECT *, line_no AS record_id FROM ($loadable_lines)),
events AS ($replayed_from(loaded))
$daily_rollup_of(events)

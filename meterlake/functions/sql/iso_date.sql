CASE WHEN regexp_full_match(ARG, '\d{4}-\d\d?-\d\d?') AND ARG NOT LIKE '0000%'
    THEN TRY_CAST(ARG AS DATE) END

CASE
    WHEN regexp_matches(ARG, '0000') THEN NULL
    WHEN regexp_full_match($trimmed(ARG), '\d{4}-\d\d?-\d\d?')
        THEN try_strptime($trimmed(ARG), '%Y-%m-%d')::DATE
    WHEN regexp_full_match($trimmed(ARG), '\d\d?/\d\d?/\d{4}')
        THEN try_strptime($trimmed(ARG), '%d/%m/%Y')::DATE
    WHEN regexp_full_match($trimmed(ARG), '\d\d?/\d\d?/\d\d')
        THEN try_strptime($trimmed(ARG), '%d/%m/%y')::DATE
END

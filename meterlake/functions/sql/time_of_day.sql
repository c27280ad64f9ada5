CASE WHEN regexp_full_match($trimmed(ARG), '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
    THEN strptime($trimmed(ARG), '%H:%M:%S')::TIME END

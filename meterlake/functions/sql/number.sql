CAST($number_text(ARG) AS DOUBLE)

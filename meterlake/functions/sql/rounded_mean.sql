(sign($millionths(ARG)) * ((abs($millionths(ARG)) + 50 * count(*)) // (100 * count(*))))::DOUBLE
    / 10000

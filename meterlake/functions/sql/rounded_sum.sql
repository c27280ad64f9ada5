(sign($millionths(ARG)) * ((abs($millionths(ARG)) + 50) // 100))::DOUBLE / 10000

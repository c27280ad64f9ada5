(ARG::DATE BETWEEN DATE '2007-01-01' AND DATE '2007-06-30')

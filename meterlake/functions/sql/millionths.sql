sum((ARG::DECIMAL(24, 6) * 1000000)::HUGEINT)

nullif(regexp_extract($trimmed(ARG), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')

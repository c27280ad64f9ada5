SELECT * FROM ($parsed_lines)
WHERE is_data AND missing_columns IS NULL
QUALIFY count(problem) OVER (PARTITION BY dataset_id) = 0

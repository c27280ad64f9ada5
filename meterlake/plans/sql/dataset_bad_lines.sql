SELECT dataset_id, line_no, problem FROM ($parsed_lines) WHERE problem IS NOT NULL

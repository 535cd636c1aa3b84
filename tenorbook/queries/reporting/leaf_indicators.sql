SELECT * FROM (${populated_lines}) WHERE funding_code NOT IN ('DP01', 'LN01')

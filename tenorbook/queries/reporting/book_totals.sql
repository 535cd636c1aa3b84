SELECT * FROM (${populated_lines}) WHERE funding_code IN ('DP01', 'LN01')

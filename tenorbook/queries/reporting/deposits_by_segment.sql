SELECT * FROM (${populated_lines}) WHERE funding_code LIKE 'DP020%'

-- Every loan row with its stage of arrears, by number and by name.
SELECT *,
       least(ceil(greatest(day_past_due, 0) / 30), 4)::INTEGER AS stage,
       ['current', '1-30', '31-60', '61-90', '91+'][stage + 1] AS band
FROM loan_snapshots

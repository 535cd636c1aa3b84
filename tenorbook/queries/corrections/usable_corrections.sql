-- One row per correction that can be applied.
SELECT DISTINCT * FROM snapshot_corrections
WHERE book IN ('dp', 'ln') AND process_dt IS NOT NULL AND account_id IS NOT NULL
  AND (change_kind = 'delete'
       OR change_kind = 'upsert' AND customer_id IS NOT NULL
          AND (funding_id IS NULL OR funding_id IN (SELECT funding_id FROM funding_indicators)))

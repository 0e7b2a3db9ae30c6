-- The rates that the reseller price sheet implies.
-- Uses: sheet_cells
WITH named AS (
    SELECT line_no, cells,
           list_transform(cells,
                          lambda c: TRY_CAST(regexp_replace(c, '[^0-9.]', '', 'g') AS DOUBLE))
               AS numbers
    FROM sheet_cells
    WHERE file_name = 'partner_rates.csv' AND line_no >= 2 AND cells[3] IS NOT NULL
)
SELECT line_no, cells[3] AS partner_name, cells[2] AS connection_type,
       CASE WHEN starts_with(cells[5], 'sch_') THEN cells[5] END AS sales_channel_id,
       numbers[7] / 100 AS commission_rate,
       numbers[10] / nullif(numbers[12], 0) AS net_multiplier_adult,
       numbers[11] / nullif(numbers[13], 0) AS net_multiplier_other
FROM named

-- The configured partners, the last entry of each channel.
WITH whole AS (
    SELECT TRY_CAST(string_agg(line, chr(10) ORDER BY line_no) AS JSON) -> '$[*]' AS entries
    FROM file_lines WHERE file_name = 'partner_list.json'
), listed AS (
    SELECT unnest(entries) AS p, generate_subscripts(entries, 1) AS place FROM whole
)
SELECT p ->> 'sales_channel_id' AS sales_channel_id, p ->> 'partner_name' AS partner_name,
       p ->> 'partner_type' AS partner_type, p ->> 'connection_type' AS connection_type,
       (p ->> 'commission_rate')::DOUBLE AS commission_rate,
       (p ->> 'net_multiplier_adult')::DOUBLE AS net_multiplier_adult,
       (p ->> 'net_multiplier_other')::DOUBLE AS net_multiplier_other,
       true AS is_active, p ->> 'notes' AS notes
FROM listed
WHERE sales_channel_id IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY sales_channel_id)

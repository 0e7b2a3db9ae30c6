-- The stored partners, and the listed ones of the channels that sell without terms.
-- Uses: partner_list, unconfigured_channels
FROM partners
UNION ALL BY NAME
FROM partner_list SEMI JOIN unconfigured_channels USING (sales_channel_id)

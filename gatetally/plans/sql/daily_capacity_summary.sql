-- Uses: ticket_fact
SELECT checkin_date, count(*) AS total_checkins,
       count(*) FILTER (NOT is_complimentary) AS paid_checkins,
       count(*) FILTER (is_complimentary) AS comp_checkins,
       count(*) FILTER (partner_type = 'direct') AS checkins_direct,
       count(*) FILTER (partner_type = 'hotel') AS checkins_hotel,
       count(*) FILTER (partner_type = 'ota') AS checkins_ota,
       count(*) FILTER (partner_type = 'group') AS checkins_group,
       comp_checkins AS checkins_complimentary,
       sum(gross_price) AS gross_revenue_redeemed, sum(net_price) AS net_revenue_redeemed
FROM ticket_fact WHERE was_redeemed GROUP BY checkin_date

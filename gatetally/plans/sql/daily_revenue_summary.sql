-- Uses: ticket_fact
SELECT purchase_date AS report_date, sales_channel_id, partner_name, partner_type, channel_group,
       count(*) AS tickets_sold, count(DISTINCT transaction_id) AS orders,
       coalesce(sum(gross_price) FILTER (paid), 0) AS gross_revenue,
       coalesce(sum(net_price) FILTER (paid), 0) AS net_revenue,
       coalesce(sum(gross_price - net_price) FILTER (paid), 0) AS commission_amount,
       avg(gross_price) FILTER (paid) AS avg_ticket_price,
       coalesce(sum(inner_charge_per_ticket), 0) AS total_inner_charges,
       coalesce(sum(outer_charge_per_ticket), 0) AS total_outer_charges,
       count(*) FILTER (paid AND was_redeemed) AS tickets_redeemed,
       count(DISTINCT transaction_id) FILTER (paid AND was_redeemed)
           AS unique_transactions_redeemed,
       count(*) FILTER (NOT paid) AS comp_tickets_sold,
       count(*) FILTER (NOT paid AND was_redeemed) AS comp_tickets_redeemed,
       avg(was_redeemed::INTEGER) FILTER (paid) AS redemption_rate
FROM (SELECT *, NOT is_complimentary AS paid FROM ticket_fact)
GROUP BY ALL

-- Uses: ticket_fact
SELECT *, tickets / sum(tickets) OVER () AS share,
       sum(tickets) OVER (ORDER BY lag_days) / sum(tickets) OVER () AS cumulative_share
FROM (SELECT (checkin_date - purchase_date)::INTEGER AS lag_days, count(*) AS tickets
      FROM ticket_fact WHERE lag_days IS NOT NULL GROUP BY ALL)

-- The tickets whose e-mail hash stands for somebody.
-- Uses: ticket_fact
SELECT * FROM ticket_fact WHERE customer_email_hash <> sha256('')

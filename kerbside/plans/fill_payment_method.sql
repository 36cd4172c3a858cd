-- Joined sales with unnamed methods labelled unknown.
SELECT transaction_id, payment_method_id, COALESCE(payment_method, 'unknown') AS payment_method
FROM (SELECT s.payment_method_id, s.truck_id, s.transaction_id, s.total, s."at",
         t.truck_name, t.truck_description, t.has_card_reader, t.fsa_rating, m.payment_method
  FROM truck_transactions s
  JOIN trucks t ON s.truck_id = t.truck_id
  JOIN payment_methods m ON s.payment_method_id = m.payment_method_id) joined

-- Existing customers that saved each payee.
SELECT b.id AS beneficiary_id, b.name, b.iban,
  (SELECT count(DISTINCT r.customer_id) FROM registered_as r
   WHERE r.beneficiary_id = b.id AND r.customer_id IN (SELECT id FROM customers)) AS nb_customers
FROM beneficiaries b

-- Card counts and exact mean limits (rounded half-up) by normalised status, type and network.
SELECT lower(trim(status)) AS status, card_type_id, card_network_id, count(*) AS nb_cards,
  CAST(sign(sum(CAST(payment_limit * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(payment_limit * 100 AS HUGEINT))) + count(payment_limit)) // (2 * count(payment_limit))) * 0.01 AS DECIMAL(14, 2)) AS avg_payment_limit,
  CAST(sign(sum(CAST(withdrawal_limit * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(withdrawal_limit * 100 AS HUGEINT))) + count(withdrawal_limit)) // (2 * count(withdrawal_limit))) * 0.01 AS DECIMAL(14, 2)) AS avg_withdrawal_limit
FROM cards GROUP BY 1, 2, 3

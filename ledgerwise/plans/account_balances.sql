-- Stored balances of all accounts, largest first.
SELECT id, num_acc, type, statut, amount AS solde FROM accounts ORDER BY amount DESC, id

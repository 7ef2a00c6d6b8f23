-- Each address with each protocol that it belongs to.
SELECT DISTINCT lower(address) AS target, protocol FROM protocol_contracts
WHERE address IS NOT NULL AND protocol IS NOT NULL

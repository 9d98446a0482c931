-- Every store of the transactions with every subgroup of them.
SELECT store_id, subgroup
FROM (SELECT DISTINCT store_id FROM transactions WHERE store_id IS NOT NULL)
CROSS JOIN (SELECT DISTINCT subgroup FROM transactions WHERE subgroup IS NOT NULL)

-- Accounts of type 1 per manager, in display order.
SELECT ka_manager_uid, ka_name, tab_name, "index"
FROM account_map WHERE type = 1
ORDER BY ka_manager_uid NULLS FIRST, "index" NULLS FIRST

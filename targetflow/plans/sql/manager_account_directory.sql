-- Per manager and type 1-3, the ordered list of accounts.
SELECT ka_manager_uid, type,
       list({'ka_name': ka_name, 'tab_name': tab_name, 'index': "index"}
            ORDER BY "index" NULLS FIRST, ka_name NULLS FIRST, tab_name NULLS FIRST) AS accounts
FROM account_map WHERE type IN (1, 2, 3)
GROUP BY ka_manager_uid, type

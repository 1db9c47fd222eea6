-- Distinct planning account names.
SELECT DISTINCT ka_name AS pillar FROM account_map WHERE type = 1

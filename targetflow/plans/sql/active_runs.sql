-- Running rows of one pillar.
SELECT * FROM run_log WHERE pillar = '${pillar}' AND lower(status) = 'running'

-- Stretches of the control history with the same open period, in time order.
WITH o AS (
  SELECT current_period, insert_dt,
         row_number() OVER (ORDER BY insert_dt, current_period NULLS FIRST) AS pos
  FROM input_control WHERE insert_dt IS NOT NULL
), f AS (
  SELECT *, CASE WHEN pos = 1 OR current_period IS DISTINCT FROM
                      lag(current_period) OVER (ORDER BY pos) THEN 1 ELSE 0 END AS is_start
  FROM o
), g AS (
  SELECT *, sum(is_start) OVER (ORDER BY pos) AS span FROM f
), s AS (
  SELECT span, min(pos) AS first_pos, count(*) AS control_rows FROM g GROUP BY span
)
SELECT g.current_period, g.insert_dt AS opened,
       (SELECT g2.insert_dt FROM g g2 WHERE g2.pos = (SELECT min(s2.first_pos) FROM s s2 WHERE s2.span = s.span + 1)) AS closed,
       s.control_rows
FROM s JOIN g ON g.pos = s.first_pos

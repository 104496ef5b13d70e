-- Accuracy on all labelled card rows of the weights from 100 gradient steps (probability >= 0.5 is fraud).
WITH RECURSIVE labelled AS (
  SELECT [V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount]::DOUBLE[] AS x, Class::DOUBLE AS y
  FROM card_transactions
  WHERE Time IS NOT NULL AND NOT isnan(Time) AND V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount) AND Class IS NOT NULL AND Class IN (0, 1)
),
steps(step, w) AS (
  SELECT 0, list_transform(range(29), lambda i: 0.0::DOUBLE)
  UNION ALL
  SELECT step + 1, list_transform(range(1, 30), lambda j: w[j] - 0.0001 * g[j])
  FROM (
    SELECT step, w, [
      avg(r * x[1]),
      avg(r * x[2]),
      avg(r * x[3]),
      avg(r * x[4]),
      avg(r * x[5]),
      avg(r * x[6]),
      avg(r * x[7]),
      avg(r * x[8]),
      avg(r * x[9]),
      avg(r * x[10]),
      avg(r * x[11]),
      avg(r * x[12]),
      avg(r * x[13]),
      avg(r * x[14]),
      avg(r * x[15]),
      avg(r * x[16]),
      avg(r * x[17]),
      avg(r * x[18]),
      avg(r * x[19]),
      avg(r * x[20]),
      avg(r * x[21]),
      avg(r * x[22]),
      avg(r * x[23]),
      avg(r * x[24]),
      avg(r * x[25]),
      avg(r * x[26]),
      avg(r * x[27]),
      avg(r * x[28]),
      avg(r * x[29])
    ] AS g
    FROM (
      SELECT s.step, s.w, l.x,
             1.0 / (1.0 + exp(-least(greatest(list_dot_product(l.x, s.w), -500.0), 500.0))) - l.y AS r
      FROM steps s, labelled l
      WHERE s.step < 100
    )
    GROUP BY step, w
  )
),
final AS (SELECT w FROM steps WHERE step = 100),
predicted AS (
  SELECT y, CASE WHEN 1.0 / (1.0 + exp(-least(greatest(list_dot_product(l.x, f.w), -500.0), 500.0))) >= 0.5
                 THEN 1.0 ELSE 0.0 END AS p
  FROM labelled l, final f
)
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE p = y)::BIGINT AS correct,
       (count(*) FILTER (WHERE p = y))::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE p = 1.0)::BIGINT AS predicted_positive
FROM predicted;

-- Accuracy, weighted precision/recall/F1 and hard-label AUC of the screening rule.
WITH labelled AS (
  SELECT * FROM card_transactions
  WHERE Time IS NOT NULL AND NOT isnan(Time) AND V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount) AND Class IS NOT NULL AND Class IN (0, 1)
),
scored AS (
  SELECT Time, Amount, Class, margin,
         1.0 / (1.0 + exp(-least(greatest(margin, -500.0), 500.0))) AS probability
  FROM (SELECT *, V4 + V11 - V3 - V10 - V12 - V14 - V17 - 8 AS margin FROM labelled)
),
c AS (
  SELECT
    count(*) AS n,
    count(*) FILTER (WHERE Class = 1 AND probability >= 0.5) AS tp,
    count(*) FILTER (WHERE Class = 0 AND probability >= 0.5) AS fp,
    count(*) FILTER (WHERE Class = 0 AND probability < 0.5) AS tn,
    count(*) FILTER (WHERE Class = 1 AND probability < 0.5) AS fn
  FROM scored
),
r AS (
  SELECT n, tp, fp, tn, fn,
    coalesce((tp::DOUBLE) / nullif(tp + fp, 0), 0) AS prec1,
    coalesce((tn::DOUBLE) / nullif(tn + fn, 0), 0) AS prec0,
    coalesce((tp::DOUBLE) / nullif(tp + fn, 0), 0) AS rec1,
    coalesce((tn::DOUBLE) / nullif(tn + fp, 0), 0) AS rec0,
    coalesce(((tp + fn)::DOUBLE) / nullif(n, 0), 0) AS w1,
    coalesce(((tn + fp)::DOUBLE) / nullif(n, 0), 0) AS w0
  FROM c
)
SELECT
  n::BIGINT AS rows,
  coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
  w1 * prec1 + w0 * prec0 AS weighted_precision,
  w1 * rec1 + w0 * rec0 AS weighted_recall,
  w1 * coalesce(2 * prec1 * rec1 / nullif(prec1 + rec1, 0), 0)
    + w0 * coalesce(2 * prec0 * rec0 / nullif(prec0 + rec0, 0), 0) AS weighted_f1,
  (rec1 + rec0) / 2 AS hard_label_auc
FROM r;

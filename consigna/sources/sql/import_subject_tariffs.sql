-- Imported tariffs, one row per subject; subjects with several rows are quarantined without values.
SELECT subject, COUNT(*)::BIGINT AS n_rows, COUNT(*) = 1 AS valid,
  CASE WHEN COUNT(*) = 1 THEN MIN(wb_percentage_remuneration) END AS wb_percentage_remuneration,
  CASE WHEN COUNT(*) = 1 THEN MIN(cost) END AS cost,
  CASE WHEN COUNT(*) = 1 THEN MIN(cost_storage)::DOUBLE END AS cost_storage
FROM subject_tariffs GROUP BY subject

-- Aggregates over a "cell" column: the four counts, precision and recall.
count(*) FILTER (cell = 'tp') AS tp,
count(*) FILTER (cell = 'fp') AS fp,
count(*) FILTER (cell = 'fn') AS fn,
count(*) FILTER (cell = 'tn') AS tn,
coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
coalesce(tp / nullif(tp + fn, 0), 0) AS recall

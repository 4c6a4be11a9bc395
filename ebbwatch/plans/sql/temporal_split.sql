-- The split of every panel row, per horizon.
SELECT horizon, customer_id, date,
       CASE WHEN date < validation_start THEN 'train'
            WHEN date < test_start THEN 'validation'
            ELSE 'test' END AS split_name,
       label,
       date >= test_start OR coalesce(label IN (0, 1), false) AS is_usable
FROM ({{panel_labels}}) JOIN ({{cutoffs}}) USING (horizon)

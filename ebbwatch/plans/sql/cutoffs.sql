-- Where each horizon's validation month and test period begin.
SELECT *
FROM (VALUES (1, DATE '2023-11-01', DATE '2023-12-01'), (2, DATE '2023-10-01', DATE '2023-11-01'))
    AS cutoffs (horizon, validation_start, test_start)

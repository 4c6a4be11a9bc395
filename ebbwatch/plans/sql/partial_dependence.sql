-- The imported two-month model's mean probability with one feature set to one of its deciles.
WITH tests AS MATERIALIZED (
    SELECT row_number() OVER () AS test,
           COLUMNS('^(transaction_|plan_|quarter$|month$)')::DOUBLE
    FROM ({{preprocess_panel}}) WHERE date >= DATE '2023-11-01'
),
cells AS (
    FROM tests UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (test))))
),
points AS (
    SELECT name AS feature, point_no::INT AS point_no,
           sorted[(point_no * len(sorted) + 9) // 10] AS feature_value
    FROM (SELECT name, list(value ORDER BY value) AS sorted FROM cells WHERE value IS NOT NULL
          GROUP BY name),
         range(1, 10) AS numbers(point_no)
),
subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS subject, 2 AS horizon, *
    FROM (
        SELECT test, feature AS varied, feature_value, name,
               if(name = feature, feature_value, value) AS value
        FROM cells, (SELECT DISTINCT feature, feature_value FROM points)
    ) PIVOT (any_value(value) FOR name IN (
        'transaction_amount', 'plan_type', 'quarter', 'month', 'transaction_3m_avg',
        'transaction_4m_avg', 'transaction_5m_avg', 'transaction_6m_avg', 'transaction_7m_avg',
        'plan_type_mode', 'plan_0_months', 'plan_1_months', 'plan_2_months', 'plan_3_months'
    ))
),
means AS (
    SELECT varied AS feature, feature_value,
           avg(1 / (1 + exp(-coalesce(margin, 0)))) AS mean_probability
    FROM subjects
    LEFT JOIN (SELECT subject, sum(added) AS margin FROM ({{tree_paths}}) GROUP BY ALL)
        USING (subject)
    GROUP BY ALL
)
SELECT feature, point_no, feature_value, mean_probability
FROM points JOIN means USING (feature, feature_value)

-- attrition rate: plain-SQL statement of the report.
WITH g AS (SELECT m.month, count(*) FILTER (WHERE joining_date <= CAST(m.month - INTERVAL 1 DAY AS DATE) AND (resign_date IS NULL OR resign_date > CAST(m.month - INTERVAL 1 DAY AS DATE))) AS opening, count(*) FILTER (WHERE joining_date <= last_day(m.month) AND (resign_date IS NULL OR resign_date > last_day(m.month))) AS closing,
             count(*) FILTER (WHERE date_trunc('month', resign_date) = m.month) AS leavers
           FROM (SELECT CAST(unnest(generate_series(date_trunc('month', $as_of) - INTERVAL (11) MONTH, date_trunc('month', $as_of), INTERVAL 1 MONTH)) AS DATE) AS month) m, employees GROUP BY m.month)
SELECT month, opening, closing, leavers, CASE WHEN opening + closing = 0 THEN 0.0 ELSE 100.0 * leavers / ((opening + closing) / 2.0) END AS rate FROM g

-- Pay lines and their amounts per day, division and pay code.
-- Summing per department first leaves the join a few rows, however skewed the departments are.
WITH per_department AS (
    SELECT extract_date, dept_no, pay_code, count(*) AS line_rows, sum(amount) AS amount
    FROM pay_lines
    WHERE extract_date BETWEEN DATE '{{ from_date }}' AND DATE '{{ to_date }}'
    GROUP BY extract_date, dept_no, pay_code
)
SELECT p.extract_date, d.division, p.pay_code,
       sum(p.line_rows) AS line_rows,
       CAST(sum(p.amount) AS DECIMAL(22, 2)) AS total_amount
FROM per_department p
LEFT JOIN departments d ON d.dept_no = p.dept_no
GROUP BY p.extract_date, d.division, p.pay_code;

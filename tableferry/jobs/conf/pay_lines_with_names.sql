-- Every pay line with its employee and department, where they are known.
--
-- Pooled accounts hold a large share of the lines, and so may lines without an employee. Such
-- lines are spread over many tasks by a salt, and each busy employee is repeated once per salt.
-- An employee is busy with one salt's share of the lines, so no more can be than there are salts.
WITH sampled AS (
    SELECT emp_no, count(*) AS sampled_lines
    FROM pay_lines TABLESAMPLE (1 PERCENT) REPEATABLE (1)
    GROUP BY emp_no
), busiest AS (
    SELECT emp_no FROM sampled
    WHERE sampled_lines * {{ salts }} >= (SELECT sum(sampled_lines) FROM sampled)
), salted_lines AS (
    SELECT /*+ BROADCAST(b) */ p.*,
           if(p.emp_no <=> b.emp_no, spark_partition_id() % {{ salts }}, 0) AS salt
    FROM pay_lines p LEFT JOIN busiest b ON b.emp_no = p.emp_no
), salted_staff AS (
    SELECT /*+ BROADCAST(b) */ e.emp_no, e.last_name, e.hire_date, salt
    FROM employees e LEFT JOIN busiest b ON b.emp_no = e.emp_no
    LATERAL VIEW explode(sequence(0, if(e.emp_no = b.emp_no, {{ salts }} - 1, 0))) AS salt
)
SELECT p.* EXCEPT (salt), e.last_name, e.hire_date, d.dept_name
FROM salted_lines p
LEFT JOIN departments d ON d.dept_no = p.dept_no
LEFT JOIN salted_staff e ON e.emp_no = p.emp_no AND e.salt = p.salt;

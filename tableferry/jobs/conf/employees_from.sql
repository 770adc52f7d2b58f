-- The staff from a given number upwards.
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date
FROM employees
WHERE emp_no >= {{ min_emp_no }};

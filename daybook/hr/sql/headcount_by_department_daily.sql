SELECT ds, department, count(*) AS headcount, CAST(sum(salary) AS BIGINT) AS total_salary
FROM employee_snapshot GROUP BY ds, department
